-- Figures published at each age beside the latest figure of the same cell.
WITH docs AS (SELECT DISTINCT ON (fetch_id) fetch_id, received_at, content_type, body FROM landed_docs),
kinds AS (
  SELECT *, json_valid(body) AS ok,
         CASE WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.valors') = 'ARRAY' THEN 'indicator'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.Data') = 'ARRAY' THEN 'price'
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$."Àmbits"') THEN 'missing_valors'
              ELSE 'other' END AS status
  FROM docs
),
elems AS (
  SELECT fetch_id, CAST(json_extract(body, '$.id_ind') AS INTEGER) AS indicator_id,
         CAST(generate_subscripts(json_extract(body, '$.valors[*]'), 1) - 1 AS INTEGER) AS position,
         unnest(json_extract(body, '$.valors[*]')) AS e
  FROM kinds WHERE status = 'indicator'
),
panel AS (
  SELECT fetched_at, fetch_id, indicator_id, area, sub_area, year, quarter, value FROM indicator_rows
  UNION ALL
  SELECT d.received_at, fetch_id, indicator_id, json_extract_string(e, '$[0]'), json_extract_string(e, '$[1]'),
         json_extract_string(e, '$[2]'), json_extract_string(e, '$[3]'), json_extract_string(e, '$[4]')
  FROM elems JOIN docs AS d USING (fetch_id) WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 5
),
typed AS (
  SELECT fetched_at, fetch_id, indicator_id, area, sub_area, quarter,
         TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS figure
  FROM panel WHERE quarter IN ('-1', '1', '2', '3', '4')
),
figures AS (
  SELECT indicator_id, area, sub_area, year, quarter, fetched_at, fetch_id, max(figure) AS figure
  FROM typed WHERE year IS NOT NULL AND figure IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT *, first_value(figure) OVER cell AS final, row_number() OVER cell AS place FROM figures
  WINDOW cell AS (PARTITION BY indicator_id, area, sub_area, year, quarter ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT indicator_id, CAST(date_part('year', fetched_at) - year AS INTEGER) AS age, count(*) AS figures,
       avg(CASE WHEN figure <> final THEN 1.0 ELSE 0.0 END) AS revised_share,
       avg(CASE WHEN figure <> 0 THEN 100 * (final / figure - 1) END) AS mean_revision_pct,
       avg(CASE WHEN figure <> 0 THEN abs(100 * (final / figure - 1)) END) AS mean_abs_revision_pct
FROM latest WHERE place > 1 GROUP BY 1, 2
