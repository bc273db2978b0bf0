-- Per hour, movements within 24 hours of lateness, and those too late.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE step >= 1),
l AS (
  SELECT step, isFraud,
         epoch_us(loaded_at) <= epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') + CAST(step AS BIGINT) * 3600000000 + 86400000000 AS on_time
  FROM ledger
)
SELECT step AS hour, count(*) FILTER (WHERE on_time) AS on_time_transactions,
       count(*) FILTER (WHERE on_time AND isFraud = 1) AS on_time_fraud_cases,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM l GROUP BY step ORDER BY hour
