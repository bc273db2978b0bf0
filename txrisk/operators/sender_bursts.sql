-- Senders with at least five movements in one hour.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE step IS NOT NULL)
SELECT nameOrig AS sender_account, step, count(*) AS movements,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')) AS risky,
       count(*) FILTER (WHERE isFraud = 1) AS frauds
FROM ledger GROUP BY nameOrig, step HAVING count(*) >= 5
ORDER BY movements DESC, sender_account, step
