-- Requests per UTC hour window and outcome.
WITH req AS (SELECT DISTINCT ON (fetch_id) * FROM fetches)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS window_start,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'ok' ELSE 'error' END AS outcome,
       count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late
FROM req GROUP BY ALL
