-- Published annual counts differing from the sum of their quarters.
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
  SELECT s.indicator_id, area, sub_area, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(value), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS v, quarter
  FROM snapshot AS s JOIN indicators AS i ON s.indicator_id = i.indicator_id WHERE i.measure = 'quantity'
),
g AS (
  SELECT indicator_id, area, sub_area, year,
         max(v) FILTER (WHERE quarter = '-1') AS published,
         CAST(sum(v) FILTER (WHERE quarter IN ('1','2','3','4')) AS BIGINT) AS quarter_sum,
         count(*) FILTER (WHERE quarter IN ('1','2','3','4')) AS n_quarter_rows
  FROM typed WHERE year IS NOT NULL GROUP BY ALL
)
SELECT *, published - quarter_sum AS diff FROM g WHERE published <> quarter_sum
