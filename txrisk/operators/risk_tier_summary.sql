-- Movements, fraud caught and mean size per risk tier, Critical first.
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
  SELECT risk_tier, min(tier_rank) AS r, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v,
         sum(amount) AS s, count(amount) AS c
  FROM tiered GROUP BY risk_tier
)
SELECT risk_tier, n AS total_transactions, frauds AS fraud_caught,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS fraud_rate_in_tier,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS fraud_value_caught,
       CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + c) // (2 * nullif(c, 0))) / 100 AS DECIMAL(38,2)) AS avg_transaction_size
FROM agg ORDER BY r
