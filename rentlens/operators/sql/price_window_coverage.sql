-- Each price fetch's month window.
WITH g AS (SELECT fetch_id, series, min(anyo * 12 + fk_periodo - 1) AS f, max(anyo * 12 + fk_periodo - 1) AS l,
               count(DISTINCT anyo * 12 + fk_periodo - 1) AS months, count(*) AS n,
               count(*) FILTER (WHERE valor IS NULL) AS null_values
        FROM price_records GROUP BY fetch_id, series)
SELECT fetch_id, series, printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month,
       printf('%04d-%02d', l // 12, l % 12 + 1) AS last_month, months, l - f + 1 - months AS missing,
       n - months AS repeated, null_values FROM g
