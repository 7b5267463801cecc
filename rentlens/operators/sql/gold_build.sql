-- Per-geography answers: building trend, homes-rent correlation, rent against inflation.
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
adjusted AS (
  SELECT area, sub_area, r.year, amount,
         lag(amount) OVER (PARTITION BY area, sub_area ORDER BY r.year, amount NULLS FIRST) * (1 + value / 100) AS adjusted_price
  FROM annual_rent AS r JOIN cpi AS c ON r.year = c.year AND c.month = 12
),
building AS (SELECT area, sub_area, avg(CASE WHEN year < 2007 THEN quantity END) AS avg_before,
                         avg(CASE WHEN year > 2007 THEN quantity END) AS avg_after FROM annual_finished GROUP BY area, sub_area),
corr AS (SELECT area, sub_area, count(*) AS supply_rent_pairs,
                     covar_pop(quantity, amount) / nullif(stddev_pop(quantity) * stddev_pop(amount), 0) AS supply_rent_r
              FROM annual_finished JOIN annual_rent USING (area, sub_area, year)
              WHERE year >= 2005 AND quantity IS NOT NULL AND amount IS NOT NULL GROUP BY area, sub_area),
beat AS (SELECT area, sub_area, count(*) AS years_compared,
                     avg(CASE WHEN amount > adjusted_price THEN 1.0 ELSE 0.0 END) AS rent_above_inflation_share
              FROM adjusted WHERE adjusted_price IS NOT NULL AND amount IS NOT NULL GROUP BY area, sub_area),
versus AS (SELECT area, sub_area, avg(growth_pct - value) AS mean_growth_over_inflation
                FROM growth AS g JOIN cpi AS c ON g.year = c.year AND c.month = 12 AND c.year >= 2005
                WHERE growth_pct IS NOT NULL AND value IS NOT NULL GROUP BY area, sub_area),
j1 AS (SELECT coalesce(b.area, c.area) AS area, coalesce(b.sub_area, c.sub_area) AS sub_area, avg_before, avg_after,
                   supply_rent_pairs, supply_rent_r
            FROM building AS b FULL JOIN corr AS c ON b.area IS NOT DISTINCT FROM c.area AND b.sub_area = c.sub_area),
j2 AS (SELECT coalesce(j1.area, t.area) AS area, coalesce(j1.sub_area, t.sub_area) AS sub_area, avg_before, avg_after,
                   supply_rent_pairs, supply_rent_r, years_compared, rent_above_inflation_share
            FROM j1 FULL JOIN beat AS t ON j1.area IS NOT DISTINCT FROM t.area AND j1.sub_area = t.sub_area),
j3 AS (SELECT coalesce(j2.area, v.area) AS area, coalesce(j2.sub_area, v.sub_area) AS sub_area, avg_before, avg_after,
                   supply_rent_pairs, supply_rent_r, years_compared, rent_above_inflation_share, mean_growth_over_inflation
            FROM j2 FULL JOIN versus AS v ON j2.area IS NOT DISTINCT FROM v.area AND j2.sub_area = v.sub_area)
SELECT area, sub_area, avg_before, avg_after,
       CASE WHEN avg_after > avg_before THEN 'more' WHEN avg_after < avg_before THEN 'fewer'
            WHEN avg_after = avg_before THEN 'same' END AS building,
       supply_rent_pairs, supply_rent_r, years_compared, rent_above_inflation_share, mean_growth_over_inflation
FROM j3
