-- Five-cell rows of landed indicator documents as text.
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
)
SELECT fetch_id, indicator_id, json_extract_string(e, '$[0]') AS area, json_extract_string(e, '$[1]') AS sub_area,
       json_extract_string(e, '$[2]') AS year, json_extract_string(e, '$[3]') AS quarter,
       json_extract_string(e, '$[4]') AS value
FROM elems WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 5
