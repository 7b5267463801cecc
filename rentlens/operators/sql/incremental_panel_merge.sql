-- Newest value per cell over landed rows plus flattened documents.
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
doc_rows AS (
  SELECT fetch_id, indicator_id, json_extract_string(e, '$[0]') AS area, json_extract_string(e, '$[1]') AS sub_area,
         json_extract_string(e, '$[2]') AS year, json_extract_string(e, '$[3]') AS quarter,
         json_extract_string(e, '$[4]') AS value, received_at AS fetched_at
  FROM (SELECT fetch_id, received_at, CAST(json_extract(body, '$.id_ind') AS INTEGER) AS indicator_id,
               unnest(json_extract(body, '$.valors[*]')) AS e FROM kinds WHERE status = 'indicator') AS t
  WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 5
),
panel AS (
  SELECT fetch_id, indicator_id, area, sub_area, year, quarter, value, fetched_at FROM indicator_rows
  UNION ALL SELECT * FROM doc_rows
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY indicator_id, area, sub_area, year, quarter
                                               ORDER BY fetched_at DESC, fetch_id DESC, value DESC NULLS LAST) AS rn FROM panel)
SELECT indicator_id, area, sub_area, year, quarter, value, fetch_id, fetched_at FROM ranked WHERE rn = 1
