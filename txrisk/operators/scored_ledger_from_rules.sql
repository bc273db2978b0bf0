-- Score, tier and action of every movement from the rule and tier settings tables.
WITH ledger AS (SELECT DISTINCT * FROM movements),
rules AS (SELECT * FROM risk_rules WHERE enabled),
points AS (
  SELECT l.txn_id,
         CAST(coalesce(sum(CASE
           WHEN r.rule_name = 'risky_type' AND list_contains(r.types, l.type) THEN r.points
           WHEN r.rule_name = 'high_value' AND l.amount > r.threshold THEN r.points
           WHEN r.rule_name = 'sender_drained' AND l.oldbalanceOrg > 0 AND l.newbalanceOrig = 0 THEN r.points
           WHEN r.rule_name = 'dest_unchanged' AND l.oldbalanceDest = 0 AND l.newbalanceDest = 0 AND l.amount > 0 THEN r.points
           WHEN r.rule_name = 'large_relative' AND l.oldbalanceOrg > 0 AND l.amount > r.threshold * l.oldbalanceOrg THEN r.points
           ELSE 0 END), 0) AS INTEGER) AS risk_score
  FROM ledger l CROSS JOIN rules r GROUP BY l.txn_id
)
SELECT p.txn_id, p.risk_score,
       (SELECT tier FROM risk_tiers t WHERE t.min_score <= p.risk_score ORDER BY min_score DESC LIMIT 1) AS risk_tier,
       (SELECT action FROM risk_tiers t WHERE t.min_score <= p.risk_score ORDER BY min_score DESC LIMIT 1) AS action
FROM points p ORDER BY p.txn_id
