-- Quarters present per quarterly series and year.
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
  SELECT s.indicator_id, area, sub_area, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, quarter
  FROM snapshot AS s JOIN indicators AS i ON s.indicator_id = i.indicator_id WHERE i.grain = 'quarterly'
),
g AS (
  SELECT indicator_id, area, sub_area, year,
         coalesce(list_sort(list_distinct(list(CAST(quarter AS INTEGER)) FILTER (WHERE quarter IN ('1','2','3','4')))), []) AS quarters,
         bool_or(quarter = '-1') AS has_annual
  FROM typed WHERE year IS NOT NULL GROUP BY ALL
)
SELECT indicator_id, area, sub_area, year, quarters, CAST(len(quarters) AS INTEGER) AS n_quarters, coalesce(has_annual, false) AS has_annual, len(quarters) = 4 AS complete FROM g
