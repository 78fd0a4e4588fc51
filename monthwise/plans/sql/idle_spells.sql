-- Unbroken runs of '0' months: idle months of the dense grid, numbered; a run keeps month minus number constant.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(occurred_at)) AS DATE) AS ps, CAST(last_day(max(occurred_at)) AS DATE) AS pe
    FROM filings
    WHERE active
),
months AS (
    SELECT CAST(unnest(generate_series(CAST(ps AS TIMESTAMP), CAST(pe AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM bounds
),
catalog AS (
    SELECT p.*, b.block_order, b.block_name
    FROM catalog_procedures p
    JOIN catalog_blocks b ON p.block_id = b.block_id
    WHERE p.active AND b.active
),
counts AS (
    SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n
    FROM filings
    WHERE active AND occurred_at IS NOT NULL
    GROUP BY ALL
),
idle AS (
    SELECT c.procedure_id, m.month_start, year(m.month_start) * 12 + month(m.month_start) AS i
    FROM catalog c
    CROSS JOIN months m
    ANTI JOIN counts k ON k.procedure_id = c.procedure_id AND k.month_start = m.month_start
    WHERE c.enabled_on IS NULL OR c.enabled_on <= last_day(m.month_start)
),
runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY procedure_id ORDER BY i) AS run
    FROM idle
)
SELECT procedure_id, min(month_start) AS first_month, max(month_start) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM runs
GROUP BY procedure_id, run
