-- Cumulative share of rows, frauds and fraud value, reviewing tiers from Critical down.
WITH ledger AS (SELECT DISTINCT * FROM movements),
scored AS (
  SELECT *,
         CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 2 ELSE 0 END AS signal_type,
         CASE WHEN amount > 200000 THEN 2 ELSE 0 END AS signal_high_value,
         CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 2 ELSE 0 END AS signal_drained,
         CASE WHEN oldbalanceDest = 0 AND newbalanceDest = 0 AND amount > 0 THEN 1 ELSE 0 END AS signal_dest_unchanged,
         CASE WHEN oldbalanceOrg > 0 AND amount > 0.8 * oldbalanceOrg THEN 1 ELSE 0 END AS signal_large_relative
  FROM ledger
),
tiered AS (
  SELECT *,
         CASE WHEN risk_score >= 6 THEN 'Critical' WHEN risk_score >= 4 THEN 'High'
              WHEN risk_score >= 2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
         CASE WHEN risk_score >= 6 THEN 1 WHEN risk_score >= 4 THEN 2
              WHEN risk_score >= 2 THEN 3 ELSE 4 END AS tier_rank,
         CASE WHEN risk_score >= 6 THEN 'CRITICAL — Review immediately'
              WHEN risk_score >= 4 THEN 'HIGH     — Review within 1 hour'
              ELSE 'MEDIUM   — Review today' END AS recommended_action
  FROM (SELECT *, CAST(signal_type + signal_high_value + signal_drained + signal_dest_unchanged
                       + signal_large_relative AS INTEGER) AS risk_score FROM scored)
),
agg AS (
  SELECT risk_tier, min(tier_rank) AS r, count(*) AS transactions,
         count(*) FILTER (WHERE isFraud = 1) AS frauds,
         CAST(coalesce(sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END), 0) AS DECIMAL(38,2)) AS fraud_value
  FROM tiered GROUP BY risk_tier
),
cum AS (
  SELECT *, sum(transactions) OVER (ORDER BY r) AS cr, sum(frauds) OVER (ORDER BY r) AS cf,
         sum(fraud_value) OVER (ORDER BY r) AS cv,
         sum(transactions) OVER () AS ar, sum(frauds) OVER () AS af, sum(fraud_value) OVER () AS av
  FROM agg
)
SELECT risk_tier, transactions, frauds, fraud_value,
       CAST((20000 * CAST(cr AS HUGEINT) + ar) // (2 * nullif(ar, 0)) AS DOUBLE) / 100 AS cum_reviewed_pct,
       CAST((20000 * CAST(cf AS HUGEINT) + af) // (2 * nullif(af, 0)) AS DOUBLE) / 100 AS cum_frauds_caught_pct,
       CAST((20000 * CAST(cv * 100 AS HUGEINT) + CAST(av * 100 AS HUGEINT)) // (2 * nullif(CAST(av * 100 AS HUGEINT), 0)) AS DOUBLE) / 100 AS cum_value_caught_pct
FROM cum ORDER BY r
