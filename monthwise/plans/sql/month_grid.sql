-- Every active catalog procedure times every month of the whole active history.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(occurred_at)) AS DATE) AS ps,
           CAST(last_day(max(occurred_at)) AS DATE) AS pe
    FROM filings
    WHERE active
),
months AS (
    SELECT CAST(unnest(generate_series(CAST(ps AS TIMESTAMP), CAST(pe AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM bounds
),
catalog AS (
    SELECT p.procedure_id, p.enabled_on
    FROM catalog_procedures p
    JOIN catalog_blocks b ON p.block_id = b.block_id
    WHERE p.active AND b.active
),
grid AS (
    SELECT c.procedure_id, m.month_start, c.enabled_on
    FROM catalog c CROSS JOIN months m
),
counts AS (
    SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n
    FROM filings
    WHERE active AND occurred_at IS NOT NULL
    GROUP BY ALL
)
SELECT procedure_id, month_start, CAST(last_day(month_start) AS DATE) AS month_end,
       CAST(year(month_start) AS INTEGER) AS report_year, CAST(month(month_start) AS INTEGER) AS report_month,
       enabled_on
FROM grid
