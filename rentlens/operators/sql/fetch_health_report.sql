-- Daily request outcomes per source.
WITH req AS (SELECT DISTINCT ON (fetch_id) * FROM fetches)
SELECT source, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late,
       avg((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) FILTER (WHERE http_status = 200) AS mean_latency_s,
       CAST(sum(n_bytes) AS BIGINT) AS bytes
FROM req GROUP BY ALL
