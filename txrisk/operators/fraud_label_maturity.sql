-- Known fraud of each day, week by week: the latest decision made by then, or the delivered label.
WITH ledger AS (SELECT DISTINCT txn_id, step, isFraud FROM movements WHERE step >= 1),
points AS (SELECT txn_id, step, isFraud, CAST(weeks AS INTEGER) AS weeks_after FROM ledger, range(13) AS r(weeks)),
known AS (
  SELECT p.txn_id, p.weeks_after, arg_max(u.is_fraud, (u.decided_at, u.update_id)) AS label
  FROM points p JOIN label_updates u ON u.txn_id = p.txn_id
   AND u.decided_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(p.step) + to_days(7 * p.weeks_after)
  GROUP BY ALL
),
labelled AS (
  SELECT (p.step - 1) // 24 + 1 AS day, p.weeks_after,
         CASE WHEN coalesce(k.label, p.isFraud) = 1 THEN 1 ELSE 0 END AS fraud
  FROM points p LEFT JOIN known k ON k.txn_id = p.txn_id AND k.weeks_after = p.weeks_after
)
SELECT day, weeks_after, count(*) AS transactions, CAST(sum(fraud) AS BIGINT) AS fraud_cases,
       CAST(round(100 * CAST(sum(fraud) AS DECIMAL(18,0)) / count(*) + 1e-9, 2) AS DOUBLE) AS fraud_rate_pct
FROM labelled GROUP BY day, weeks_after
