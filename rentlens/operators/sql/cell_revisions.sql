-- Changes of a cell's value between successive fetches.
WITH per_fetch AS (
  SELECT indicator_id, area, sub_area, year, quarter, fetch_id, fetched_at, max(value) AS value FROM indicator_rows
  GROUP BY indicator_id, area, sub_area, year, quarter, fetch_id, fetched_at
),
paired AS (
  SELECT indicator_id, area, sub_area, year, quarter,
         lag(fetch_id) OVER w AS old_fetch_id, fetch_id AS new_fetch_id,
         lag(value) OVER w AS old_value, value AS new_value, fetched_at AS new_fetched_at
  FROM per_fetch WINDOW w AS (PARTITION BY indicator_id, area, sub_area, year, quarter ORDER BY fetched_at, fetch_id)
)
SELECT * FROM paired WHERE old_fetch_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
