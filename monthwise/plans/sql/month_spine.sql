-- Every month of the whole active history, one row per month start.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(occurred_at)) AS DATE) AS ps,
           CAST(last_day(max(occurred_at)) AS DATE) AS pe
    FROM filings
    WHERE active
)
SELECT CAST(unnest(generate_series(CAST(ps AS TIMESTAMP), CAST(pe AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM bounds
