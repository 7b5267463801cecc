-- Homes started beside homes finished per geography and year, with the gap.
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
s AS (SELECT area, sub_area, year, max(quantity) AS started FROM annual_started WHERE year IS NOT NULL GROUP BY ALL),
f AS (SELECT area, sub_area, year, max(quantity) AS finished FROM annual_finished WHERE year IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.area, f.area) AS area, coalesce(s.sub_area, f.sub_area) AS sub_area,
       coalesce(s.year, f.year) AS year, started, finished, started - finished AS gap
FROM s FULL JOIN f ON s.area IS NOT DISTINCT FROM f.area AND s.sub_area = f.sub_area AND s.year = f.year
