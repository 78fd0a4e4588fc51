-- The row of the greatest recorded_at of each transaction, where only one distinct row has it.
WITH latest AS (
    SELECT DISTINCT f.*
    FROM filings f
    JOIN (SELECT txn_id, max(recorded_at) AS recorded_at FROM filings GROUP BY txn_id) m
        ON f.txn_id = m.txn_id AND f.recorded_at = m.recorded_at
)
SELECT *
FROM latest
QUALIFY count(*) OVER (PARTITION BY txn_id) = 1
