-- Failed requests never followed by a success for the same target.
WITH req AS (SELECT DISTINCT ON (fetch_id) * FROM fetches)
SELECT fetch_id, source, indicator_id, series, region, requested_at, http_status, attempt FROM req AS f
WHERE (http_status IS NULL OR http_status <> 200)
  AND NOT EXISTS (SELECT 1 FROM req AS s WHERE s.http_status = 200 AND s.requested_at > f.requested_at
                  AND s.source IS NOT DISTINCT FROM f.source AND s.indicator_id IS NOT DISTINCT FROM f.indicator_id
                  AND s.series IS NOT DISTINCT FROM f.series AND s.region IS NOT DISTINCT FROM f.region)
