-- Newest value of every panel cell over all fetches.
WITH ranked AS (
  SELECT indicator_id, area, sub_area, year, quarter, value, fetch_id, fetched_at,
         row_number() OVER (PARTITION BY indicator_id, area, sub_area, year, quarter ORDER BY fetched_at DESC, fetch_id DESC, value DESC NULLS LAST) AS rn
  FROM indicator_rows
)
SELECT indicator_id, area, sub_area, year, quarter, value, fetch_id, fetched_at FROM ranked WHERE rn = 1
