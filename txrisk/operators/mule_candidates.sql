-- Receivers of at least two frauds.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE isFraud = 1),
agg AS (SELECT nameDest, count(*) AS n, sum(amount) AS s, count(amount) AS c, min(step) AS f, max(step) AS l
        FROM ledger WHERE nameDest IS NOT NULL GROUP BY nameDest HAVING count(*) >= 2)
SELECT nameDest AS destination_account, n AS fraud_receipts, CAST(s AS DECIMAL(38,2)) AS total_received,
       CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + c) // (2 * nullif(c, 0))) / 100 AS DECIMAL(38,2)) AS avg_received_per_transaction, f AS first_seen_hour, l AS last_seen_hour
FROM agg ORDER BY fraud_receipts DESC, destination_account
