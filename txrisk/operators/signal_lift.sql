-- How often each signal fires, the fraud it catches and its lift.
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
fired AS (
  SELECT 1 AS pos, 'signal_type' AS signal, signal_type <> 0 AS on_, isFraud FROM tiered
  UNION ALL SELECT 2, 'signal_high_value', signal_high_value <> 0, isFraud FROM tiered
  UNION ALL SELECT 3, 'signal_drained', signal_drained <> 0, isFraud FROM tiered
  UNION ALL SELECT 4, 'signal_dest_unchanged', signal_dest_unchanged <> 0, isFraud FROM tiered
  UNION ALL SELECT 5, 'signal_large_relative', signal_large_relative <> 0, isFraud FROM tiered
),
agg AS (
  SELECT pos, signal, count(*) FILTER (WHERE on_) AS fired,
         count(*) FILTER (WHERE on_ AND isFraud = 1) AS fired_frauds,
         count(*) AS all_rows, count(*) FILTER (WHERE isFraud = 1) AS all_frauds
  FROM fired GROUP BY pos, signal
)
SELECT signal, fired, fired_frauds, CAST((20000 * CAST(fired_frauds AS HUGEINT) + fired) // (2 * nullif(fired, 0)) AS DOUBLE) / 100 AS fired_rate_pct,
       CAST((20000 * CAST(fired_frauds AS HUGEINT) + all_frauds) // (2 * nullif(all_frauds, 0)) AS DOUBLE) / 100 AS recall_pct,
       (CAST(fired_frauds AS DOUBLE) * all_rows) / nullif(CAST(fired AS DOUBLE) * all_frauds, 0) AS lift
FROM agg ORDER BY pos
