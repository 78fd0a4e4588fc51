-- Filings per month of occurrence, undated ones under null.
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS filings,
       count(*) FILTER (active) AS active_filings
FROM filings
GROUP BY ALL
