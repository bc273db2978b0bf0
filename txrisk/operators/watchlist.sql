-- The 50 highest-scoring movements with a score of at least 4.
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
)
SELECT txn_id, nameOrig AS sender, nameDest AS receiver, type,
       CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount,
       CAST(round(oldbalanceOrg, 2) AS DECIMAL(18,2)) AS balance_before_sending,
       CAST(round(newbalanceOrig, 2) AS DECIMAL(18,2)) AS balance_after_sending,
       step AS hour, risk_score, recommended_action, isFraud AS confirmed_fraud
FROM tiered WHERE risk_score >= 4
ORDER BY risk_score DESC, amount DESC NULLS LAST, txn_id
LIMIT 50
