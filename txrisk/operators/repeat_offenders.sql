-- Senders with at least two frauds.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE isFraud = 1),
agg AS (SELECT nameOrig, count(*) AS n, sum(amount) AS s, count(amount) AS c, min(step) AS f, max(step) AS l
        FROM ledger WHERE nameOrig IS NOT NULL GROUP BY nameOrig HAVING count(*) >= 2)
SELECT nameOrig AS sender_account, n AS fraud_transactions, CAST(s AS DECIMAL(38,2)) AS total_fraud_value,
       CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + c) // (2 * nullif(c, 0))) / 100 AS DECIMAL(38,2)) AS avg_fraud_amount, f AS first_seen_at_hour, l AS last_seen_at_hour,
       CAST(l - f AS INTEGER) AS active_hours
FROM agg ORDER BY total_fraud_value DESC NULLS LAST, sender_account
