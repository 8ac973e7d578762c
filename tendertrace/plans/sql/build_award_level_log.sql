WITH dated AS (
    SELECT id_aggiudicazione AS case_id, 'AWARDS' AS event_name, 0 AS life_rank,
           data_aggiudicazione_definitiva AS date_text, criterio_aggiudicazione, NULL AS motivo_risoluzione
    FROM (SELECT DISTINCT * FROM raw_awards)
    UNION ALL SELECT id_aggiudicazione, 'CONTRACT_START', 1, data_stipula_contratto, NULL, NULL
    FROM (SELECT DISTINCT * FROM raw_starts)
    UNION ALL SELECT id_aggiudicazione, 'CONTRACT_DUE', 2, data_termine_contrattuale, NULL, NULL
    FROM (SELECT DISTINCT * FROM raw_starts)
    UNION ALL SELECT id_aggiudicazione, 'CONTRACT_END', 3, data_effettiva_ultimazione, NULL, motivo_risoluzione
    FROM (SELECT DISTINCT * FROM raw_ends)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY parsed, life_rank, criterio_aggiudicazione, motivo_risoluzione) AS n
    FROM dated JOIN valid_dates USING (date_text)
)
SELECT case_id, event_name, parsed AS event_timestamp,
       coalesce(last_value(COLUMNS('^((criterio|motivo).*)') IGNORE NULLS) OVER earlier,
                first_value(COLUMNS('^((criterio|motivo).*)') IGNORE NULLS) OVER later) AS "\1",
       count(*) OVER (PARTITION BY case_id) AS case_len
FROM numbered
WINDOW earlier AS (PARTITION BY case_id ORDER BY n),
       later AS (PARTITION BY case_id ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY first_value(event_name) OVER earlier = 'AWARDS'
