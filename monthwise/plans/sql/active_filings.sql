-- Transactions whose soft-delete flag is true; copies kept.
SELECT txn_id, procedure_id, occurred_at, recorded_at, active
FROM filings
WHERE active
