-- Amount band, block of hours and confusion cell of every movement.
WITH ledger AS (SELECT DISTINCT * FROM movements),
last_band AS (SELECT max(band_no) AS b FROM amount_bands),
catch_all AS (SELECT min(period_no) AS p FROM hour_periods WHERE first_step IS NULL AND last_step IS NULL),
placed AS (
  SELECT l.*,
         coalesce((SELECT min(band_no) FROM amount_bands ab
                    WHERE ab.upper_amount > l.amount AND ab.band_no < (SELECT b FROM last_band)),
                  (SELECT b FROM last_band)) AS band_no,
         coalesce((SELECT min(period_no) FROM hour_periods hp WHERE l.step BETWEEN hp.first_step AND hp.last_step),
                  (SELECT p FROM catch_all)) AS period_no
  FROM ledger l
)
SELECT p.txn_id, ab.label AS amount_band, hp.label AS time_period,
       CASE WHEN isFraud = 1 AND isFlaggedFraud = 1 THEN 'True Positive  — Caught correctly'
            WHEN isFraud = 1 AND isFlaggedFraud = 0 THEN 'False Negative — Fraud MISSED by system'
            WHEN isFraud = 0 AND isFlaggedFraud = 1 THEN 'False Positive — Wrongly flagged'
            WHEN isFraud = 0 AND isFlaggedFraud = 0 THEN 'True Negative  — Correctly ignored' END AS outcome
FROM placed p JOIN amount_bands ab USING (band_no) JOIN hour_periods hp USING (period_no)
ORDER BY p.txn_id
