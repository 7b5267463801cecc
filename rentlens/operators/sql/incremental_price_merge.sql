-- Newest value and type per series month over landed records and price documents.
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
doc_prices AS (
  SELECT fetch_id, json_extract_string(body, '$.COD') AS series, received_at AS fetched_at,
         unnest(json_extract(body, '$.Data[*]')) AS r
  FROM kinds WHERE status = 'price' AND json_extract_string(body, '$.COD') IS NOT NULL
),
prices AS (
  SELECT fetch_id, series, anyo, fk_periodo, fk_tipodato, valor, fetched_at FROM price_records
  UNION ALL
  SELECT fetch_id, series, CAST(json_extract(r, '$.Anyo') AS BIGINT), CAST(json_extract(r, '$.FK_Periodo') AS BIGINT),
         CAST(json_extract(r, '$.FK_TipoDato') AS BIGINT), CAST(json_extract(r, '$.Valor') AS DOUBLE), fetched_at
  FROM doc_prices
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series, anyo, fk_periodo
                                               ORDER BY fetched_at DESC, fetch_id DESC, valor DESC NULLS LAST) AS rn FROM prices)
SELECT series, anyo AS year, fk_periodo AS month, valor AS value, fk_tipodato AS type, fetch_id, fetched_at
FROM ranked WHERE rn = 1
