-- Yearly mean and December value of every price series.
WITH months AS (
  SELECT series, anyo AS year, fk_periodo AS month, valor AS value, fk_tipodato AS type, fetch_id, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series, anyo, fk_periodo
                                     ORDER BY fetched_at DESC, fetch_id DESC, valor DESC NULLS LAST) AS rn
        FROM price_records) AS t WHERE rn = 1
),
summary AS (
  SELECT series, CAST(year AS INTEGER) AS year, CAST(count(value) AS INTEGER) AS months, avg(value) AS mean_rate,
         max(value) FILTER (WHERE month = 12) AS december
  FROM months GROUP BY series, year
)
SELECT * FROM summary
