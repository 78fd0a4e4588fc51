-- Cells of 2019-03-15 to 2021-08-10 for every month of the years touched; null outside the range.
WITH catalog AS (
    SELECT p.*, b.block_order, b.block_name
    FROM catalog_procedures p
    JOIN catalog_blocks b ON p.block_id = b.block_id
    WHERE p.active AND b.active
),
months AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
),
counts AS (
    SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n
    FROM filings
    WHERE active AND occurred_at >= TIMESTAMP '2019-03-15' AND occurred_at < TIMESTAMP '2021-08-11'
    GROUP BY ALL
),
cells AS (
    SELECT c.*, m.month_start, coalesce(k.n, 0) AS n,
           c.enabled_on IS NOT NULL AND c.enabled_on > last_day(m.month_start) AS hidden,
           m.month_start BETWEEN DATE '2019-03-01' AND DATE '2021-08-01' AS inside
    FROM catalog c
    CROSS JOIN months m
    LEFT JOIN counts k ON k.procedure_id = c.procedure_id AND k.month_start = m.month_start
)
SELECT procedure_id, block_order, block_name, procedure_order, procedure_name,
       CAST(year(month_start) AS INTEGER) AS report_year, CAST(month(month_start) AS INTEGER) AS report_month,
       CASE WHEN inside THEN CASE WHEN hidden THEN 'ST' ELSE CAST(n AS VARCHAR) END END AS cell,
       CASE WHEN inside THEN CASE WHEN hidden THEN 0 ELSE n END END AS value
FROM cells
