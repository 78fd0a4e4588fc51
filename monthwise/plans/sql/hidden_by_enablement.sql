-- Procedure-months before enablement that still hold active transactions.
WITH catalog AS (
    SELECT p.procedure_id, p.enabled_on
    FROM catalog_procedures p
    JOIN catalog_blocks b ON p.block_id = b.block_id
    WHERE p.active AND b.active
),
counts AS (
    SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n
    FROM filings
    WHERE active AND occurred_at IS NOT NULL
    GROUP BY ALL
)
SELECT k.procedure_id, k.month_start, c.enabled_on, k.n AS hidden
FROM counts k
JOIN catalog c ON c.procedure_id = k.procedure_id
WHERE c.enabled_on IS NOT NULL AND last_day(k.month_start) < c.enabled_on
