-- Fraud measures over two-hour blocks with the rate change from the previous block.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE step >= 1),
agg AS (
  SELECT (step - 1) // 2 AS p, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v
  FROM ledger GROUP BY (step - 1) // 2
),
r AS (SELECT *, (20000 * CAST(frauds AS HUGEINT) + n) // (2 * n) AS h FROM agg),
c AS (SELECT *, h - lag(h) OVER (ORDER BY p) AS d FROM r)
SELECT CAST(p * 2 + 1 AS INTEGER) AS period_start, CAST((p + 1) * 2 AS INTEGER) AS period_end,
       n AS total_transactions, frauds AS fraud_cases, CAST(h AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS fraud_value, CAST(d AS DOUBLE) / 100 AS rate_change,
       CASE WHEN d > 0 THEN 'up' WHEN d < 0 THEN 'down' WHEN d = 0 THEN 'flat' END AS direction
FROM c ORDER BY period_start
