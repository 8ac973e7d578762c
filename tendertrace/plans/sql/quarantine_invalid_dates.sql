SELECT event_name, cig, date_text, count(*) AS n_rows, coalesce(bool_or(used), false) AS blocks_strict_build
FROM (SELECT *, cig IN (SELECT cig FROM kept_notices) AS used FROM later_dates
      UNION ALL
      SELECT cig, 'TENDER_NOTICE', data_pubblicazione,
             EXISTS (FROM kept_notices k WHERE k.cig = n.cig AND k.data_pubblicazione = n.data_pubblicazione)
      FROM clean_notices n)
ANTI JOIN valid_dates USING (date_text)
WHERE date_text IS NOT NULL GROUP BY ALL
