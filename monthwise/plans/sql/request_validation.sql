-- The first date rule each logged report call breaks, or NULL.
WITH history AS (
    SELECT count(*) > 0 AS has_history FROM filings WHERE active AND occurred_at IS NOT NULL
)
SELECT r.request_id,
       CASE WHEN r.start_date IS NULL AND r.end_date IS NOT NULL THEN 'start_missing'
            WHEN r.start_date IS NOT NULL AND r.end_date IS NULL THEN 'end_missing'
            WHEN r.start_date IS NULL AND r.end_date IS NULL AND NOT h.has_history THEN 'no_active_history'
            WHEN r.start_date > r.end_date THEN 'start_after_end'
       END AS error
FROM report_requests r, history h
