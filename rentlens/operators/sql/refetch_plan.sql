-- Extracts and price series to request again, with the reason.
WITH log AS (SELECT DISTINCT ON (fetch_id) * FROM fetches),
landed AS (
  SELECT fetch_id FROM indicator_rows UNION SELECT fetch_id FROM price_records
  UNION SELECT fetch_id FROM landed_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND (json_type(body, '$.valors') = 'ARRAY' OR json_type(body, '$.Data') = 'ARRAY')
),
marked AS (
  SELECT l.*, coalesce(http_status = 200 AND fetch_id IN (SELECT fetch_id FROM landed), false) AS usable,
         row_number() OVER (PARTITION BY source, indicator_id, series, region ORDER BY requested_at, fetch_id) AS n
  FROM log AS l
),
targets AS (
  SELECT source, indicator_id, series, region, max(n) AS requests, max(n) FILTER (usable) AS good,
         max(requested_at) FILTER (usable) AS last_usable
  FROM marked GROUP BY source, indicator_id, series, region
),
reasons AS (
  SELECT *, CASE WHEN good IS NULL THEN 'never' WHEN good < requests THEN 'failed'
                 WHEN last_usable < (SELECT max(requested_at) FROM fetches) - INTERVAL 180 DAY THEN 'stale' END AS reason
  FROM targets
)
SELECT source, indicator_id, series, region, reason, last_usable, requests - coalesce(good, 0) AS attempts_since
FROM reasons WHERE reason IS NOT NULL
