-- One canonical name per level and code across all landed code lists.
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
SELECT * FROM canonical
