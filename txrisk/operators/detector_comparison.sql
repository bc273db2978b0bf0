-- The existing flag and the rule score as detectors.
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
cells AS (
  SELECT 'existing_flag' AS detector,
         count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS tp,
         count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS fn,
         count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS fp,
         count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS tn
  FROM tiered
  UNION ALL
  SELECT 'risk_score',
         count(*) FILTER (WHERE isFraud = 1 AND risk_score >= 4),
         count(*) FILTER (WHERE isFraud = 1 AND risk_score < 4),
         count(*) FILTER (WHERE isFraud = 0 AND risk_score >= 4),
         count(*) FILTER (WHERE isFraud = 0 AND risk_score < 4)
  FROM tiered
)
SELECT detector, tp, fn, fp, tn, CAST((20000 * CAST(tp AS HUGEINT) + (tp + fn)) // (2 * nullif((tp + fn), 0)) AS DOUBLE) / 100 AS recall_pct, CAST((20000 * CAST(fn AS HUGEINT) + (tp + fn)) // (2 * nullif((tp + fn), 0)) AS DOUBLE) / 100 AS miss_rate_pct
FROM cells
