-- Annual rent in constant 2005 money.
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
months AS (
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
SELECT area, sub_area, r.year, amount, index, amount * 100 / index AS real_amount
FROM rent_y AS r JOIN cum AS c ON r.year = c.year AND c.series = 'CPI-NAT-GEN'
