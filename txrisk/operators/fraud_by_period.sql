-- Fraud measures per block of hours from the hour_periods table.
WITH ledger AS (SELECT DISTINCT * FROM movements),
catch_all AS (SELECT min(period_no) AS p FROM hour_periods WHERE first_step IS NULL AND last_step IS NULL),
placed AS (
  SELECT l.*, coalesce(
           (SELECT min(period_no) FROM hour_periods hp
             WHERE l.step BETWEEN hp.first_step AND hp.last_step),
           (SELECT p FROM catch_all)) AS period_no
  FROM ledger l
),
agg AS (
  SELECT period_no, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v
  FROM placed GROUP BY period_no
)
SELECT hp.label AS time_period, n AS total_transactions, frauds AS fraud_cases,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS fraud_value
FROM agg JOIN hour_periods hp USING (period_no) ORDER BY period_no
