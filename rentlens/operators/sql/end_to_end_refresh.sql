-- Inflation-adjusted rent computed over landed rows plus flattened documents.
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
doc_prices AS (
  SELECT fetch_id, json_extract_string(body, '$.COD') AS series, received_at AS fetched_at,
         unnest(json_extract(body, '$.Data[*]')) AS r
  FROM kinds WHERE status = 'price' AND json_extract_string(body, '$.COD') IS NOT NULL
),
panel AS (
  SELECT fetch_id, indicator_id, area, sub_area, year, quarter, value, fetched_at FROM indicator_rows
  UNION ALL SELECT * FROM doc_rows
),
prices AS (
  SELECT fetch_id, series, anyo, fk_periodo, fk_tipodato, valor, fetched_at FROM price_records
  UNION ALL
  SELECT fetch_id, series, CAST(json_extract(r, '$.Anyo') AS BIGINT), CAST(json_extract(r, '$.FK_Periodo') AS BIGINT),
         CAST(json_extract(r, '$.FK_TipoDato') AS BIGINT), CAST(json_extract(r, '$.Valor') AS DOUBLE), fetched_at
  FROM doc_prices
),
fetch_rank AS (
  SELECT indicator_id, area, sub_area, fetch_id,
         row_number() OVER (PARTITION BY indicator_id, area, sub_area ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM (SELECT DISTINCT indicator_id, area, sub_area, fetch_id, fetched_at FROM panel) AS f
),
snapshot AS (
  SELECT r.* FROM panel AS r JOIN fetch_rank AS w
    ON w.rn = 1 AND r.indicator_id = w.indicator_id AND r.area IS NOT DISTINCT FROM w.area
   AND r.sub_area = w.sub_area AND r.fetch_id = w.fetch_id
),
annual_rent AS (
  SELECT area, sub_area, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS amount
  FROM snapshot WHERE indicator_id = 1660 AND quarter = '-1'
),
cpi AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM (
    SELECT anyo AS year, fk_periodo AS month, valor AS value,
           row_number() OVER (PARTITION BY anyo, fk_periodo ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM prices WHERE series = 'CPI-NAT-GEN'
  ) AS t WHERE rn = 1
)
SELECT area, sub_area, r.year, amount,
       lag(amount) OVER (PARTITION BY area, sub_area ORDER BY r.year, amount NULLS FIRST) * (1 + value / 100) AS adjusted_price
FROM annual_rent AS r JOIN cpi AS c ON r.year = c.year AND c.month = 12
