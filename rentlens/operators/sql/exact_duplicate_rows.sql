-- Rows repeated verbatim inside one fetch.
WITH g AS (SELECT *, count(*) AS copies FROM indicator_rows GROUP BY ALL)
SELECT * FROM g WHERE copies > 1
