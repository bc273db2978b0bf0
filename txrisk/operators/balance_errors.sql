-- Per type, movements whose balances do not reconcile with the amount, and their fraud.
WITH ledger AS (
  SELECT *, CASE WHEN type = 'CASH_IN' THEN -amount ELSE amount END AS paid FROM (SELECT DISTINCT * FROM movements)
),
f AS (
  SELECT type, isFraud = 1 AS fraud,
         oldbalanceOrg - paid <> newbalanceOrig AS s_off,
         NOT (oldbalanceDest = 0 AND newbalanceDest = 0) AND oldbalanceDest + paid <> newbalanceDest AS r_off
  FROM ledger
),
agg AS (
  SELECT type, count(*) AS n,
         count(*) FILTER (WHERE s_off) AS se, count(*) FILTER (WHERE s_off AND fraud) AS sef,
         count(*) FILTER (WHERE r_off) AS re, count(*) FILTER (WHERE r_off AND fraud) AS ref,
         count(*) FILTER (WHERE fraud) AS fr
  FROM f GROUP BY type
)
SELECT type, n AS total_transactions, se AS sender_errors,
       CAST((20000 * CAST(sef AS HUGEINT) + se) // (2 * nullif(se, 0)) AS DOUBLE) / 100 AS sender_error_fraud_pct,
       re AS receiver_errors,
       CAST((20000 * CAST(ref AS HUGEINT) + re) // (2 * nullif(re, 0)) AS DOUBLE) / 100 AS receiver_error_fraud_pct,
       CAST((20000 * CAST(fr AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS fraud_rate_pct
FROM agg ORDER BY type NULLS LAST
