-- Label versions per movement, each valid until the next change.
WITH known AS (SELECT * FROM label_updates WHERE txn_id IN (SELECT txn_id FROM movements)),
marked AS (SELECT *, lag(is_fraud) OVER (PARTITION BY txn_id ORDER BY decided_at, update_id) AS prev FROM known),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> is_fraud)
SELECT txn_id, is_fraud, decided_at AS valid_from,
       lead(decided_at) OVER (PARTITION BY txn_id ORDER BY decided_at, update_id) AS valid_to,
       update_id, source,
       lead(decided_at) OVER (PARTITION BY txn_id ORDER BY decided_at, update_id) IS NULL AS is_current
FROM starts ORDER BY txn_id, valid_from, update_id
