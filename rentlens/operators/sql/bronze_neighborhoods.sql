-- Distinct (code, name) pairs of the neighbourhood level of all code lists.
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
lvl AS (SELECT json_extract(body, '$."Àmbits"."107"') AS m FROM kinds WHERE status <> 'not_json' AND json_type(body, '$."Àmbits"') = 'OBJECT'),
kv AS (SELECT unnest(json_keys(m)) AS code, m FROM lvl WHERE json_type(m) = 'OBJECT')
SELECT DISTINCT code, json_extract_string(m, '$."' || code || '"') AS name FROM kv
