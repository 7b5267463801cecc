-- How often and by how much rent growth beat December inflation since 2005.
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
)
SELECT area, sub_area, count(*) AS years, count(*) FILTER (WHERE growth_pct > value) AS years_above,
       avg(growth_pct - value) AS mean_gap
FROM growth AS g JOIN cpi AS c ON g.year = c.year AND c.month = 12 AND c.year >= 2005
WHERE growth_pct IS NOT NULL AND value IS NOT NULL GROUP BY area, sub_area
