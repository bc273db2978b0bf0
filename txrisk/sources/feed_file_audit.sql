-- Lines per feed file by outcome.
WITH cleaned AS (
  SELECT *, rtrim(regexp_replace(line, '^' || chr(65279), ''), chr(13)) AS clean FROM ledger_feed
),
split AS (SELECT *, string_split(clean, ',') AS f FROM cleaned),
judged AS (
  SELECT *,
         CASE WHEN clean = '' THEN 'blank'
              WHEN clean = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud' THEN 'header'
              WHEN len(f) <> 11 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) >= 1) THEN 'bad_step'
              WHEN f[2] NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'bad_type'
              WHEN NOT (regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(18,2)) IS NOT NULL
                    AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[5] AS DECIMAL(18,2)) IS NOT NULL
                    AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(18,2)) IS NOT NULL
                    AND regexp_full_match(f[8], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[8] AS DECIMAL(18,2)) IS NOT NULL
                    AND regexp_full_match(f[9], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[9] AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number'
              WHEN length(f[4]) = 0 OR length(f[7]) = 0 THEN 'bad_name'
              WHEN f[10] NOT IN ('0', '1') OR f[11] NOT IN ('0', '1') THEN 'bad_label'
              ELSE 'valid' END AS verdict
  FROM split
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE verdict = 'header') AS header_lines,
       count(*) FILTER (WHERE verdict = 'blank') AS blank_lines,
       count(*) FILTER (WHERE verdict = 'valid') AS valid_lines,
       count(*) FILTER (WHERE verdict NOT IN ('valid', 'blank', 'header')) AS rejected_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       min(file_loaded_at) AS first_loaded_at
FROM judged GROUP BY file_name ORDER BY file_name
