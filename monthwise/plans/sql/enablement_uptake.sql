-- Procedures enabled within the period, by year of enablement and months since, one row a procedure and month first.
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
aged AS (
    SELECT c.procedure_id, year(c.enabled_on) AS enabled_year,
           datediff('month', c.enabled_on, m.month_start) AS age, coalesce(k.n, 0) AS n,
           sum(coalesce(k.n, 0)) OVER (PARTITION BY c.procedure_id ORDER BY m.month_start) AS so_far
    FROM catalog c
    JOIN bounds b ON c.enabled_on BETWEEN b.ps AND b.pe
    JOIN months m ON m.month_start >= date_trunc('month', c.enabled_on)
    LEFT JOIN counts k ON k.procedure_id = c.procedure_id AND k.month_start = m.month_start
)
SELECT CAST(enabled_year AS INTEGER) AS enabled_year, CAST(age AS INTEGER) AS age, count(*) AS procedures,
       count(*) FILTER (so_far > 0) AS started, CAST(sum(n) AS BIGINT) AS filings
FROM aged
GROUP BY ALL
