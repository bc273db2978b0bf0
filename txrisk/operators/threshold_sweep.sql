-- Rows flagged and frauds caught for every score cut-off 0..8.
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
cut AS (SELECT CAST(range AS INTEGER) AS min_score FROM range(0, 9)),
agg AS (
  SELECT min_score,
         (SELECT count(*) FROM tiered WHERE risk_score >= min_score) AS flagged,
         (SELECT count(*) FROM tiered WHERE risk_score >= min_score AND isFraud = 1) AS hits,
         (SELECT count(*) FROM tiered) AS n,
         (SELECT count(*) FROM tiered WHERE isFraud = 1) AS f
  FROM cut
)
SELECT min_score, flagged, hits, CAST((20000 * CAST(flagged AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS reviewed_pct,
       CAST((20000 * CAST(hits AS HUGEINT) + f) // (2 * nullif(f, 0)) AS DOUBLE) / 100 AS recall_pct, CAST((20000 * CAST(hits AS HUGEINT) + flagged) // (2 * nullif(flagged, 0)) AS DOUBLE) / 100 AS precision_pct
FROM agg ORDER BY min_score
