-- The fraud baseline after later decisions, next to the delivered one.
WITH ledger AS (SELECT DISTINCT * FROM movements),
wins AS (
  SELECT txn_id, arg_max(is_fraud, (decided_at, update_id)) AS is_fraud,
         arg_max(source, (decided_at, update_id)) AS label_source, max(decided_at) AS label_decided_at
  FROM label_updates GROUP BY txn_id
),
j AS (
  SELECT l.isFraud AS delivered, CASE WHEN w.txn_id IS NOT NULL THEN w.is_fraud ELSE l.isFraud END AS final, amount
  FROM ledger l LEFT JOIN wins w ON w.txn_id = l.txn_id
),
agg AS (
  SELECT count(*) AS n, coalesce(sum(delivered), 0) AS d, coalesce(sum(final), 0) AS f,
         count(*) FILTER (WHERE final IS DISTINCT FROM delivered) AS r,
         sum(CASE WHEN final = 1 THEN amount ELSE 0 END) AS v
  FROM j
)
SELECT n AS total_transactions, d AS delivered_fraud_cases, f AS final_fraud_cases, r AS relabelled,
       CAST((20000 * CAST(f AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS final_fraud_rate_pct, CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS final_fraud_value
FROM agg
