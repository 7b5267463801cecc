-- Records of landed price documents.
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
recs AS (SELECT fetch_id, json_extract_string(body, '$.COD') AS series, unnest(json_extract(body, '$.Data[*]')) AS r
         FROM kinds WHERE status = 'price' AND json_extract_string(body, '$.COD') IS NOT NULL)
SELECT fetch_id, series, CAST(json_extract(r, '$.Anyo') AS BIGINT) AS year,
       CAST(json_extract(r, '$.FK_Periodo') AS BIGINT) AS month, CAST(json_extract(r, '$.Valor') AS DOUBLE) AS value
FROM recs
