-- The four silver datasets tagged by name.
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
annual_rent AS (
  SELECT area, sub_area, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS amount
  FROM snapshot WHERE indicator_id = 1660 AND quarter = '-1'
),
typed_annual_started AS (
  SELECT area, sub_area, quarter, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(value), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity
  FROM snapshot WHERE indicator_id = 1330
),
annual_started AS (
  SELECT area, sub_area, year, quantity FROM typed_annual_started WHERE quarter = '-1'
  UNION
  SELECT area, sub_area, year, CAST(sum(quantity) AS BIGINT) FROM typed_annual_started
  WHERE quarter IS NOT NULL AND quarter <> '-1' GROUP BY area, sub_area, year
),
typed_annual_finished AS (
  SELECT area, sub_area, quarter, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(value), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity
  FROM snapshot WHERE indicator_id = 1331
),
annual_finished AS (
  SELECT area, sub_area, year, quantity FROM typed_annual_finished WHERE quarter = '-1'
  UNION
  SELECT area, sub_area, year, CAST(sum(quantity) AS BIGINT) FROM typed_annual_finished
  WHERE quarter IS NOT NULL AND quarter <> '-1' GROUP BY area, sub_area, year
),
cpi AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM (
    SELECT anyo AS year, fk_periodo AS month, valor AS value,
           row_number() OVER (PARTITION BY anyo, fk_periodo ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM price_records WHERE series = 'CPI-NAT-GEN'
  ) AS t WHERE rn = 1
)
SELECT 'annual_rent' AS dataset, area, sub_area, year, CAST(NULL AS INTEGER) AS month, amount AS measure FROM annual_rent
UNION ALL SELECT 'annual_started', area, sub_area, year, NULL, CAST(quantity AS DOUBLE) FROM annual_started
UNION ALL SELECT 'annual_finished', area, sub_area, year, NULL, CAST(quantity AS DOUBLE) FROM annual_finished
UNION ALL SELECT 'cpi', NULL, NULL, year, month, value FROM cpi
