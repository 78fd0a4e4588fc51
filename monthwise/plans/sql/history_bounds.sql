-- Whole months spanned by the active, dated transactions.
SELECT CAST(date_trunc('month', min(occurred_at)) AS DATE) AS period_start,
       CAST(last_day(max(occurred_at)) AS DATE) AS period_end
FROM filings
WHERE active
