-- December rate of each year from 2005.
WITH cpi AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM (
    SELECT anyo AS year, fk_periodo AS month, valor AS value,
           row_number() OVER (PARTITION BY anyo, fk_periodo ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM price_records WHERE series = 'CPI-NAT-GEN'
  ) AS t WHERE rn = 1
)
SELECT year, month, value FROM cpi WHERE month = 12 AND year >= 2005
