-- Fraud count, rate and value per type as stored.
WITH ledger AS (SELECT DISTINCT * FROM movements),
agg AS (
  SELECT type, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v
  FROM ledger GROUP BY type
)
SELECT type AS transaction_type, n AS total_transactions, frauds AS fraud_cases,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS total_fraud_value
FROM agg ORDER BY fraud_cases DESC NULLS LAST, transaction_type NULLS LAST
