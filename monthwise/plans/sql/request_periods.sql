-- The period of each valid logged report call, whole history when no dates are given.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(occurred_at)) AS DATE) AS ps,
           CAST(last_day(max(occurred_at)) AS DATE) AS pe
    FROM filings
    WHERE active
),
periods AS (
    SELECT r.request_id,
           CASE WHEN r.start_date IS NULL AND r.end_date IS NULL THEN b.ps ELSE r.start_date END AS period_start,
           CASE WHEN r.start_date IS NULL AND r.end_date IS NULL THEN b.pe ELSE r.end_date END AS period_end
    FROM report_requests r, bounds b
    WHERE (r.start_date IS NULL AND r.end_date IS NULL AND b.ps IS NOT NULL)
       OR (r.start_date IS NOT NULL AND r.end_date IS NOT NULL AND r.start_date <= r.end_date)
)
SELECT request_id, period_start, period_end,
       CAST((year(period_end) * 12 + month(period_end)) - (year(period_start) * 12 + month(period_start)) + 1 AS INTEGER) AS months
FROM periods
