-- Newest value of each cell among fetches made by 2023-07-01 UTC.
WITH ranked AS (
  SELECT indicator_id, area, sub_area, year, quarter, value, fetch_id, fetched_at,
         row_number() OVER (PARTITION BY indicator_id, area, sub_area, year, quarter ORDER BY fetched_at DESC, fetch_id DESC, value DESC NULLS LAST) AS rn
  FROM indicator_rows WHERE fetched_at <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
)
SELECT indicator_id, area, sub_area, year, quarter, value, fetch_id, fetched_at FROM ranked WHERE rn = 1
