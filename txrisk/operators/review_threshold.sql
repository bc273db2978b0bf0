-- The amount band with the highest fraud rate, with its lower edge.
WITH ledger AS (SELECT DISTINCT * FROM movements),
last_band AS (SELECT max(band_no) AS b FROM amount_bands),
banded AS (
  SELECT l.*, coalesce(
           (SELECT min(band_no) FROM amount_bands ab
             WHERE ab.upper_amount > l.amount AND ab.band_no < (SELECT b FROM last_band)),
           (SELECT b FROM last_band)) AS band_no
  FROM ledger l
),
agg AS (SELECT band_no, count(*) AS n, coalesce(sum(isFraud), 0) AS frauds FROM banded GROUP BY band_no)
SELECT ab.label AS amount_band, ab.lower_amount, CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS fraud_rate_pct
FROM agg JOIN amount_bands ab USING (band_no)
ORDER BY CAST(frauds AS DOUBLE) / n DESC, band_no LIMIT 1
