-- One homes-finished figure per year: the published count, else the quarter sum.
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
typed AS (
  SELECT area, sub_area, quarter,
         CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$')
              THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$')
              THEN TRY_CAST(regexp_extract(trim(value), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity
  FROM snapshot WHERE indicator_id = 1331 AND quarter IS NOT NULL
),
g AS (
  SELECT area, sub_area, year,
         max(CASE WHEN quarter = '-1' THEN quantity END) AS published,
         CAST(sum(CASE WHEN quarter <> '-1' THEN quantity END) AS BIGINT) AS quarter_sum
  FROM typed GROUP BY area, sub_area, year
)
SELECT area, sub_area, year, coalesce(published, quarter_sum) AS quantity,
       CASE WHEN published IS NOT NULL THEN 'published' ELSE 'quarters' END AS source
FROM g
