-- Correlation of the i-th homes-finished row (from 2005) with the i-th rent row per geography.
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
h AS (SELECT area, sub_area, quantity, row_number() OVER (PARTITION BY area, sub_area ORDER BY year NULLS FIRST, quantity NULLS FIRST) AS position
         FROM annual_finished WHERE year >= 2005),
r AS (SELECT area, sub_area, amount, row_number() OVER (PARTITION BY area, sub_area ORDER BY year NULLS FIRST, amount NULLS FIRST) AS position
         FROM annual_rent),
p AS (SELECT h.area, h.sub_area, quantity, amount FROM h JOIN r USING (area, sub_area, position)
         WHERE quantity IS NOT NULL AND amount IS NOT NULL)
SELECT area, sub_area, count(*) AS n_pairs,
       CASE WHEN var_pop(quantity) > 0 AND var_pop(amount) > 0
            THEN covar_pop(quantity, amount) / (stddev_pop(quantity) * stddev_pop(amount)) END AS pearson_r
FROM p GROUP BY area, sub_area
