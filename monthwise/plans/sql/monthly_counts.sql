-- Active, dated transactions per procedure and calendar month.
SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n
FROM filings
WHERE active AND occurred_at IS NOT NULL
GROUP BY ALL
