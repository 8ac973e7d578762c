SELECT oggetto_principale_contratto, sezione_regionale,
       (row_number() OVER (peers ORDER BY duration_months DESC, case_id))::INT AS position,
       case_id, duration_months, median(duration_months) OVER peers AS group_median
FROM (SELECT DISTINCT case_id, oggetto_principale_contratto, sezione_regionale FROM saved_log) JOIN case_spans USING (case_id)
WHERE oggetto_principale_contratto IS NOT NULL AND sezione_regionale IS NOT NULL
WINDOW peers AS (PARTITION BY oggetto_principale_contratto, sezione_regionale)
QUALIFY position <= 10
