-- Compounded price level from December rates, 2005 = 100.
WITH months AS (
  SELECT series, anyo AS year, fk_periodo AS month, valor AS value, fk_tipodato AS type, fetch_id, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series, anyo, fk_periodo
                                     ORDER BY fetched_at DESC, fetch_id DESC, valor DESC NULLS LAST) AS rn
        FROM price_records) AS t WHERE rn = 1
),
dec AS (SELECT series, CAST(year AS INTEGER) AS year, value FROM months WHERE month = 12 AND year >= 2005 AND value IS NOT NULL),
run AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY year) AS rk FROM dec),
cum AS (SELECT series, year, 100 * exp(sum(CASE WHEN year = 2005 THEN 0 ELSE ln(1 + value / 100) END)
                                               OVER (PARTITION BY series ORDER BY year)) AS index
        FROM run WHERE year - 2005 = rk - 1)
SELECT * FROM cum
