-- One-row fraud baseline over the ledger, each movement counted once.
WITH ledger AS (SELECT DISTINCT * FROM movements),
agg AS (
  SELECT count(*) AS n,
         sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS fraud_value,
         sum(CASE WHEN isFraud = 1 THEN amount END) AS fraud_sum,
         count(CASE WHEN isFraud = 1 THEN amount END) AS fraud_n,
         sum(CASE WHEN isFraud = 0 THEN amount END) AS legit_sum,
         count(CASE WHEN isFraud = 0 THEN amount END) AS legit_n,
         max(CASE WHEN isFraud = 1 THEN amount END) AS largest
  FROM ledger
)
SELECT n AS total_transactions,
       frauds AS total_fraud_cases,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(fraud_value, 0) AS DECIMAL(38,2)) AS total_fraud_value,
       CAST(sign(fraud_sum) * ((2 * abs(CAST(fraud_sum * 100 AS HUGEINT)) + fraud_n) // (2 * nullif(fraud_n, 0))) / 100 AS DECIMAL(38,2)) AS avg_fraud_amount,
       CAST(sign(legit_sum) * ((2 * abs(CAST(legit_sum * 100 AS HUGEINT)) + legit_n) // (2 * nullif(legit_n, 0))) / 100 AS DECIMAL(38,2)) AS avg_legit_amount,
       CAST(largest AS DECIMAL(18,2)) AS largest_fraud_amount
FROM agg
