-- Each grid month labelled 'ST' before enablement, else its count as text, with the masked value.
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
SELECT g.procedure_id, g.month_start,
       CASE WHEN g.enabled_on IS NOT NULL AND last_day(g.month_start) < g.enabled_on THEN 'ST'
            ELSE CAST(coalesce(k.n, 0) AS VARCHAR) END AS cell,
       CAST(CASE WHEN g.enabled_on IS NOT NULL AND last_day(g.month_start) < g.enabled_on THEN 0
            ELSE coalesce(k.n, 0) END AS BIGINT) AS value
FROM grid g
LEFT JOIN counts k ON k.procedure_id = g.procedure_id AND k.month_start = g.month_start
