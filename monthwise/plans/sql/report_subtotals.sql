-- Monthly numbers per block label and over all blocks, from the dense grid of procedures and months.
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
cells AS (
    SELECT c.block_order, c.block_name, m.month_start,
           CASE WHEN c.enabled_on > last_day(m.month_start) THEN 0 ELSE coalesce(k.n, 0) END AS n
    FROM catalog c
    CROSS JOIN months m
    LEFT JOIN counts k ON k.procedure_id = c.procedure_id AND k.month_start = m.month_start
)
SELECT 'block' AS level, block_order, min(block_name) AS block_name, CAST(year(month_start) AS INTEGER) AS report_year,
       CAST(sum(n) FILTER (month(month_start) = 1) AS BIGINT) AS ENE,
       CAST(sum(n) FILTER (month(month_start) = 2) AS BIGINT) AS FEB,
       CAST(sum(n) FILTER (month(month_start) = 3) AS BIGINT) AS MAR,
       CAST(sum(n) FILTER (month(month_start) = 4) AS BIGINT) AS ABR,
       CAST(sum(n) FILTER (month(month_start) = 5) AS BIGINT) AS MAY,
       CAST(sum(n) FILTER (month(month_start) = 6) AS BIGINT) AS JUN,
       CAST(sum(n) FILTER (month(month_start) = 7) AS BIGINT) AS JUL,
       CAST(sum(n) FILTER (month(month_start) = 8) AS BIGINT) AS AGO,
       CAST(sum(n) FILTER (month(month_start) = 9) AS BIGINT) AS SEP,
       CAST(sum(n) FILTER (month(month_start) = 10) AS BIGINT) AS OCT,
       CAST(sum(n) FILTER (month(month_start) = 11) AS BIGINT) AS NOV,
       CAST(sum(n) FILTER (month(month_start) = 12) AS BIGINT) AS DIC,
       CAST(sum(n) AS BIGINT) AS total
FROM cells
GROUP BY block_order, lower(rtrim(block_name, ' ')), year(month_start)
UNION ALL
SELECT 'all', NULL, NULL, CAST(year(month_start) AS INTEGER),
       CAST(sum(n) FILTER (month(month_start) = 1) AS BIGINT) AS ENE,
       CAST(sum(n) FILTER (month(month_start) = 2) AS BIGINT) AS FEB,
       CAST(sum(n) FILTER (month(month_start) = 3) AS BIGINT) AS MAR,
       CAST(sum(n) FILTER (month(month_start) = 4) AS BIGINT) AS ABR,
       CAST(sum(n) FILTER (month(month_start) = 5) AS BIGINT) AS MAY,
       CAST(sum(n) FILTER (month(month_start) = 6) AS BIGINT) AS JUN,
       CAST(sum(n) FILTER (month(month_start) = 7) AS BIGINT) AS JUL,
       CAST(sum(n) FILTER (month(month_start) = 8) AS BIGINT) AS AGO,
       CAST(sum(n) FILTER (month(month_start) = 9) AS BIGINT) AS SEP,
       CAST(sum(n) FILTER (month(month_start) = 10) AS BIGINT) AS OCT,
       CAST(sum(n) FILTER (month(month_start) = 11) AS BIGINT) AS NOV,
       CAST(sum(n) FILTER (month(month_start) = 12) AS BIGINT) AS DIC,
       CAST(sum(n) AS BIGINT)
FROM (SELECT month_start, n FROM cells UNION ALL SELECT month_start, 0 FROM months)
GROUP BY year(month_start)
