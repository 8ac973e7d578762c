WITH firsts AS (
    SELECT case_id AS cig, min(event_timestamp) FILTER (event_name = 'TENDER_NOTICE') AS notice, min(event_timestamp) AS earliest
    FROM source_events GROUP BY ALL
)
SELECT cig,
       CASE WHEN NOT EXISTS (FROM raw_notices n WHERE n.cig = ids.cig) THEN 'no_notice'
            WHEN NOT EXISTS (FROM kept_notices n WHERE n.cig = ids.cig) THEN 'filtered'
            WHEN notice IS NULL THEN 'undated_notice'
            WHEN earliest < notice THEN 'wrong_start'
            WHEN n_rows IS NULL THEN 'unclassified'
            ELSE 'kept' END AS outcome,
       coalesce(n_rows, 0) AS log_rows,
       n_rows IS NOT NULL AND EXISTS (
           FROM source_events WHERE case_id = ids.cig AND event_name != 'TENDER_NOTICE' AND event_timestamp = notice) AS tied_start
FROM (SELECT DISTINCT cig FROM source_rows WHERE cig IS NOT NULL) ids
LEFT JOIN firsts USING (cig)
LEFT JOIN (SELECT case_id AS cig, count(*) AS n_rows FROM built_log GROUP BY ALL) USING (cig)
