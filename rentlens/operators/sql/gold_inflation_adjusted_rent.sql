-- Rent beside the previous matched year's rent grown by this year's December rate.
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
cpi AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM (
    SELECT anyo AS year, fk_periodo AS month, valor AS value,
           row_number() OVER (PARTITION BY anyo, fk_periodo ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM price_records WHERE series = 'CPI-NAT-GEN'
  ) AS t WHERE rn = 1
)
SELECT area, sub_area, r.year, amount,
       lag(amount) OVER (PARTITION BY area, sub_area ORDER BY r.year, amount NULLS FIRST) * (1 + value / 100) AS adjusted_price
FROM annual_rent AS r JOIN cpi AS c ON r.year = c.year AND c.month = 12
