-- Mean homes finished strictly before and after 2007 per geography.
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
typed_annual_finished AS (
  SELECT area, sub_area, quarter, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(value), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity
  FROM snapshot WHERE indicator_id = 1331
),
annual_finished AS (
  SELECT area, sub_area, year, quantity FROM typed_annual_finished WHERE quarter = '-1'
  UNION
  SELECT area, sub_area, year, CAST(sum(quantity) AS BIGINT) FROM typed_annual_finished
  WHERE quarter IS NOT NULL AND quarter <> '-1' GROUP BY area, sub_area, year
)
SELECT area, sub_area, avg(CASE WHEN year < 2007 THEN quantity END) AS avg_before,
       avg(CASE WHEN year > 2007 THEN quantity END) AS avg_after
FROM annual_finished GROUP BY area, sub_area
