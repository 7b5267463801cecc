-- OLS of rent growth on last year's homes finished and December inflation.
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
rent_y AS (
  SELECT area, sub_area, year, avg(amount) AS amount FROM annual_rent WHERE year IS NOT NULL
  GROUP BY area, sub_area, year HAVING avg(amount) IS NOT NULL
),
growth AS (
  SELECT c.area, c.sub_area, c.year, c.amount,
         CASE WHEN p.amount <> 0 THEN p.year END AS prev_year,
         CASE WHEN p.amount <> 0 THEN 100 * (c.amount / p.amount - 1) END AS growth_pct
  FROM rent_y AS c LEFT JOIN rent_y AS p
    ON c.area IS NOT DISTINCT FROM p.area AND c.sub_area = p.sub_area AND p.year = c.year - 1
),
cpi AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM (
    SELECT anyo AS year, fk_periodo AS month, valor AS value,
           row_number() OVER (PARTITION BY anyo, fk_periodo ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM price_records WHERE series = 'CPI-NAT-GEN'
  ) AS t WHERE rn = 1
),
typed_all AS (
  SELECT s.indicator_id, s.area, s.sub_area, i.measure, CASE WHEN regexp_matches(trim(s.year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(s.year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(s.value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(s.value) AS DOUBLE) END AS v, s.quarter
  FROM snapshot AS s JOIN indicators AS i ON s.indicator_id = i.indicator_id
),
series_groups AS (
  SELECT indicator_id, area, sub_area, year, any_value(measure) AS measure,
         avg(CASE WHEN quarter = '-1' THEN v END) AS pub_mean,
         max(CASE WHEN quarter = '-1' THEN v END) AS pub_max,
         avg(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_mean,
         sum(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_sum
  FROM typed_all WHERE year IS NOT NULL GROUP BY indicator_id, area, sub_area, year
),
annual_series AS (
  SELECT indicator_id, area, sub_area, year,
         CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END AS value,
         CASE WHEN (CASE WHEN measure = 'amount' THEN pub_mean ELSE pub_max END) IS NOT NULL THEN 'published'
              ELSE 'quarters' END AS source
  FROM series_groups
  WHERE (CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END) IS NOT NULL
),
obs AS (
  SELECT g.growth_pct AS y, f.value AS x1, c.value AS x2
  FROM growth AS g
  JOIN annual_series AS f ON f.indicator_id = 1331 AND f.area IS NOT DISTINCT FROM g.area
   AND f.sub_area = g.sub_area AND f.year = g.year - 1
  JOIN cpi AS c ON c.year = g.year AND c.month = 12
  WHERE g.year >= 2005 AND g.growth_pct IS NOT NULL AND f.value IS NOT NULL AND c.value IS NOT NULL
),
m AS (
  SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v11, var_pop(x2) AS v22,
         covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS v1y, covar_pop(x2, y) AS v2y
  FROM obs
),
b AS (
  SELECT n, my, m1, m2, (v1y * v22 - v2y * v12) / (v11 * v22 - v12 * v12) AS b1,
         (v2y * v11 - v1y * v12) / (v11 * v22 - v12 * v12) AS b2
  FROM m WHERE n >= 3 AND v11 * v22 - v12 * v12 > 1e-12 * v11 * v22
)
SELECT 'intercept' AS term, my - b1 * m1 - b2 * m2 AS estimate, n FROM b
UNION ALL SELECT 'finished_prev_year', b1, n FROM b
UNION ALL SELECT 'inflation_december', b2, n FROM b
