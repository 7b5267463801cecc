-- Indicator extracts whose newest landed fetch is over 180 days old.
WITH req AS (SELECT DISTINCT ON (fetch_id) * FROM fetches),
used AS (SELECT fetch_id FROM indicator_rows UNION SELECT fetch_id FROM landed_docs),
newest AS (SELECT indicator_id, region, max(requested_at) AS newest FROM req
             WHERE source = 'indicator' AND http_status = 200 AND fetch_id IN (SELECT fetch_id FROM used) GROUP BY ALL),
now AS (SELECT max(requested_at) AS now FROM fetches)
SELECT indicator_id, region, newest, CAST(floor((epoch_us(now) - epoch_us(newest)) / 86400000000) AS INTEGER) AS age_days
FROM newest, now WHERE newest < now - INTERVAL 180 DAYS
