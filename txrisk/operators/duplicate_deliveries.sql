-- Movements delivered more than once.
SELECT txn_id, count(*) AS deliveries, min(loaded_at) AS loaded_at, min(type) AS type,
       min(amount) AS amount, min(step) AS step
FROM movements GROUP BY txn_id HAVING count(*) >= 2 ORDER BY txn_id
