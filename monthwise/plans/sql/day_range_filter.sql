-- Active transactions in the whole days 2020-02-01 .. 2020-02-29.
SELECT txn_id, procedure_id, occurred_at, recorded_at, active
FROM filings
WHERE active
  AND occurred_at >= TIMESTAMP '2020-02-01 00:00:00'
  AND occurred_at < TIMESTAMP '2020-03-01 00:00:00'
