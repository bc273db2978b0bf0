-- Per risky type, movements to a receiver whose balance stays zero.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE type IN ('TRANSFER', 'CASH_OUT')),
agg AS (
  SELECT type, count(*) AS n, sum(isFraud) AS actual_fraud,
         count(*) FILTER (WHERE oldbalanceDest = 0 AND newbalanceDest = 0 AND amount > 0) AS s
  FROM ledger GROUP BY type
)
SELECT type, n AS total_transactions, actual_fraud, s AS suspicious_dest_balance, CAST((20000 * CAST(s AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS suspicious_pct
FROM agg ORDER BY type
