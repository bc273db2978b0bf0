-- Fraud measures per hour of the day.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE step >= 1),
agg AS (
  SELECT CAST((step - 1) % 24 AS INTEGER) AS hour_of_day, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v
  FROM ledger GROUP BY 1
)
SELECT hour_of_day, n AS total_transactions, frauds AS fraud_cases,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS fraud_value
FROM agg ORDER BY hour_of_day
