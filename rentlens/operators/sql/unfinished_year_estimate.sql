-- Latest years with only some quarters, scaled up by what those quarters usually hold of a year.
WITH winners AS (
  SELECT indicator_id, area, sub_area, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM indicator_rows GROUP BY ALL
),
typed AS (
  SELECT r.indicator_id, r.area, r.sub_area, r.quarter,
         TRY_CAST(regexp_extract(trim(r.year), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(trim(r.value), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) AS n
  FROM indicator_rows AS r JOIN winners AS w
    ON r.indicator_id = w.indicator_id AND r.area IS NOT DISTINCT FROM w.area
   AND r.sub_area = w.sub_area AND r.fetch_id = w.fetch_id
  WHERE r.indicator_id IN (SELECT indicator_id FROM indicators WHERE measure = 'quantity')
),
known AS (SELECT * FROM typed WHERE year IS NOT NULL AND n IS NOT NULL),
counts AS (
  SELECT indicator_id, area, sub_area, year, CAST(quarter AS INTEGER) AS q, max(n) AS n
  FROM known WHERE quarter IN ('1', '2', '3', '4') GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY indicator_id, area, sub_area, year) AS present,
                 max(year) OVER (PARTITION BY indicator_id, area, sub_area) AS latest FROM counts),
unfinished AS (
  SELECT indicator_id, area, sub_area, year, list(q ORDER BY q) AS quarters, CAST(sum(n) AS BIGINT) AS so_far
  FROM sized AS s WHERE year = latest AND present < 4
    AND NOT EXISTS (SELECT 1 FROM known AS k WHERE k.quarter = '-1' AND k.indicator_id = s.indicator_id
                    AND k.area IS NOT DISTINCT FROM s.area AND k.sub_area = s.sub_area AND k.year = s.year)
  GROUP BY ALL
),
shared AS (
  SELECT u.*, CASE WHEN sum(s.n) <> 0 THEN coalesce(sum(s.n) FILTER (WHERE list_contains(u.quarters, s.q)), 0) / sum(s.n) END AS usual_share
  FROM unfinished AS u LEFT JOIN sized AS s
    ON s.present = 4 AND s.year < u.year AND s.indicator_id = u.indicator_id
   AND s.area IS NOT DISTINCT FROM u.area AND s.sub_area = u.sub_area
  GROUP BY ALL
)
SELECT *, CASE WHEN usual_share <> 0 THEN so_far / usual_share END AS estimate FROM shared
