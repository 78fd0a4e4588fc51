-- Every publication counts all that was recorded by then; publications that change nothing are left out.
WITH tx AS (
    SELECT procedure_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, recorded_at
    FROM filings
    WHERE active AND occurred_at IS NOT NULL
),
publications AS (
    SELECT unnest(generate_series(date_trunc('month', min(recorded_at)), max(recorded_at) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS day
    FROM tx
),
counted AS (
    SELECT procedure_id, month_start, day, count(*) AS n
    FROM tx JOIN publications ON recorded_at <= day
    GROUP BY ALL
),
changed AS (
    SELECT *
    FROM counted
    QUALIFY n <> coalesce(lag(n) OVER (PARTITION BY procedure_id, month_start ORDER BY day), 0)
)
SELECT procedure_id, month_start, CAST(day AS DATE) AS published_on, n,
       CAST(lead(day) OVER (PARTITION BY procedure_id, month_start ORDER BY day) AS DATE) AS replaced_on
FROM changed
