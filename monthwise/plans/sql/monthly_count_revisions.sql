-- Months whose count reported at 2025-01-01 00:00 is revised by rows recorded later.
SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start,
       count(*) FILTER (WHERE recorded_at <= TIMESTAMP '2025-01-01 00:00:00') AS reported,
       count(*) FILTER (WHERE occurred_at < TIMESTAMP '2025-01-01 00:00:00'
                          AND recorded_at > TIMESTAMP '2025-01-01 00:00:00') AS late
FROM filings
WHERE active AND occurred_at IS NOT NULL
GROUP BY ALL
HAVING late > 0
