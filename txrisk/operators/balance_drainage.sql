-- Sender balances and drained share per label, risky types only.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE type IN ('TRANSFER', 'CASH_OUT')),
agg AS (
  SELECT isFraud, count(*) AS n, sum(oldbalanceOrg) AS bs, count(oldbalanceOrg) AS bc,
         sum(newbalanceOrig) AS as_, count(newbalanceOrig) AS ac,
         count(*) FILTER (WHERE newbalanceOrig = 0) AS d
  FROM ledger GROUP BY isFraud
)
SELECT isFraud, n AS transactions, CAST(sign(bs) * ((2 * abs(CAST(bs * 100 AS HUGEINT)) + bc) // (2 * nullif(bc, 0))) / 100 AS DECIMAL(38,2)) AS avg_balance_before, CAST(sign(as_) * ((2 * abs(CAST(as_ * 100 AS HUGEINT)) + ac) // (2 * nullif(ac, 0))) / 100 AS DECIMAL(38,2)) AS avg_balance_after,
       d AS drained_to_zero_count, CAST((20000 * CAST(d AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS drained_to_zero_pct
FROM agg ORDER BY isFraud NULLS LAST
