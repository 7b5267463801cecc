-- Annual rent of every neighbourhood with its canonical name.
WITH fetch_rank AS (
  SELECT indicator_id, area, sub_area, fetch_id,
         row_number() OVER (PARTITION BY indicator_id, area, sub_area ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM (SELECT DISTINCT indicator_id, area, sub_area, fetch_id, fetched_at FROM indicator_rows) AS f
),
snapshot AS (
  SELECT r.* FROM indicator_rows AS r JOIN fetch_rank AS w
    ON w.rn = 1 AND r.indicator_id = w.indicator_id AND r.area IS NOT DISTINCT FROM w.area
   AND r.sub_area = w.sub_area AND r.fetch_id = w.fetch_id
),
typed_all AS (
  SELECT s.indicator_id, s.area, s.sub_area, i.measure, CASE WHEN regexp_matches(trim(s.year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(s.year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(s.value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(s.value) AS DOUBLE) END AS v, s.quarter
  FROM snapshot AS s JOIN indicators AS i ON s.indicator_id = i.indicator_id
),
series_groups AS (
  SELECT indicator_id, area, sub_area, year, any_value(measure) AS measure,
         avg(CASE WHEN quarter = '-1' THEN v END) AS pub_mean,
         max(CASE WHEN quarter = '-1' THEN v END) AS pub_max,
         avg(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_mean,
         sum(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_sum
  FROM typed_all WHERE year IS NOT NULL GROUP BY indicator_id, area, sub_area, year
),
annual_series AS (
  SELECT indicator_id, area, sub_area, year,
         CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END AS value,
         CASE WHEN (CASE WHEN measure = 'amount' THEN pub_mean ELSE pub_max END) IS NOT NULL THEN 'published'
              ELSE 'quarters' END AS source
  FROM series_groups
  WHERE (CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END) IS NOT NULL
),
docs AS (SELECT DISTINCT ON (fetch_id) fetch_id, received_at, content_type, body FROM landed_docs),
kinds AS (
  SELECT *, json_valid(body) AS ok,
         CASE WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.valors') = 'ARRAY' THEN 'indicator'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.Data') = 'ARRAY' THEN 'price'
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$."Àmbits"') THEN 'missing_valors'
              ELSE 'other' END AS status
  FROM docs
),
amb AS (SELECT fetch_id, json_extract(body, '$."Àmbits"') AS a FROM kinds
         WHERE status <> 'not_json' AND json_type(body, '$."Àmbits"') = 'OBJECT'),
lv AS (SELECT fetch_id, unnest(json_keys(a)) AS level, a FROM amb),
lc AS (SELECT fetch_id, level, json_extract(a, '$."' || level || '"') AS m FROM lv),
entries AS (SELECT fetch_id, level, unnest(json_keys(m)) AS code, m FROM lc WHERE json_type(m) = 'OBJECT'),
named AS (SELECT fetch_id, level, code, json_extract_string(m, '$."' || code || '"') AS name FROM entries),
forms AS (SELECT level, code, name, count(DISTINCT fetch_id) AS docs,
                    regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g') AS spelling
             FROM named WHERE name IS NOT NULL GROUP BY level, code, name),
forms2 AS (SELECT *, nfc_normalize(lower(spelling)) AS normal FROM forms),
by_spelling AS (SELECT level, code, normal, spelling, sum(docs) AS sd FROM forms2 GROUP BY ALL),
by_normal AS (SELECT *, sum(sd) OVER (PARTITION BY level, code, normal) AS nd FROM by_spelling),
best AS (SELECT *, row_number() OVER (PARTITION BY level, code ORDER BY nd DESC, normal, sd DESC, spelling) AS r FROM by_normal),
counts AS (SELECT level, code, CAST(count(DISTINCT name) AS INTEGER) AS n_spellings,
                     CAST(count(DISTINCT normal) AS INTEGER) AS n_names FROM forms2 GROUP BY level, code),
canonical AS (SELECT b.level, b.code, b.spelling AS name, n_spellings, n_names
                 FROM best AS b JOIN counts AS c ON b.level = c.level AND b.code = c.code WHERE r = 1)
SELECT s.sub_area, c.name, s.year, s.value AS amount, s.source FROM annual_series AS s
LEFT JOIN canonical AS c ON c.level = '107' AND c.code = s.sub_area
WHERE s.indicator_id = 1660 AND s.area = '107'
