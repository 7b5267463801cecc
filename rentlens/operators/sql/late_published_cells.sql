-- Cells first seen after an earlier fetch of their series had passed their period end.
WITH cells AS (
  SELECT indicator_id, area, sub_area, year, quarter, min(fetched_at) AS first_seen,
         make_timestamptz(CAST(year AS INTEGER) + CASE WHEN quarter IN ('-1', '4') THEN 1 ELSE 0 END,
                          CASE WHEN quarter IN ('-1', '4') THEN 1 ELSE CAST(quarter AS INTEGER) * 3 + 1 END,
                          1, 0, 0, 0, 'UTC') AS period_end
  FROM indicator_rows
  WHERE regexp_matches(year, '^[0-9]{4}$') AND quarter IN ('-1', '1', '2', '3', '4')
  GROUP BY ALL
),
series_fetches AS (SELECT DISTINCT indicator_id, area, sub_area, fetched_at FROM indicator_rows)
SELECT indicator_id, area, sub_area, year, quarter, period_end, first_seen,
       CAST(floor((epoch_us(first_seen) - epoch_us(period_end)) / 86400000000) AS INTEGER) AS delay_days
FROM cells AS c
WHERE EXISTS (SELECT 1 FROM series_fetches AS s
              WHERE s.indicator_id IS NOT DISTINCT FROM c.indicator_id AND s.area IS NOT DISTINCT FROM c.area AND s.sub_area IS NOT DISTINCT FROM c.sub_area
                AND s.fetched_at >= c.period_end AND s.fetched_at < c.first_seen)
