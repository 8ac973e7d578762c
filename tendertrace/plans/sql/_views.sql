markers AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                   '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS marker
),

lifecycle AS (
    FROM unnest(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS',
                 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'])
         WITH ORDINALITY AS activities(event_name, life_rank)
),

thresholds AS (
    FROM (VALUES ('LAVORI', 'W', 5382000), ('SERVIZI', 'S', 215000), ('FORNITURE', 'U', 215000))
         AS amounts(label, oggetto_principale_contratto, threshold)
),

regions AS (
    SELECT unnest(['LOMBARDIA', 'PIEMONTE', 'LAZIO', 'SICILIA', 'VENETO', 'TOSCANA', 'EMILIA ROMAGNA', 'CAMPANIA',
                   'PUGLIA', 'SARDEGNA', 'LIGURIA', 'CALABRIA', 'MARCHE', 'ABRUZZO', 'FRIULI VENEZIA GIULIA', 'UMBRIA',
                   'BASILICATA', 'VALLE D''AOSTA', 'MOLISE', 'PROVINCIA AUTONOMA DI TRENTO',
                   'PROVINCIA AUTONOMA DI BOLZANO', ' PROVINCIA AUTONOMA DI BOLZANO']) AS name
),

-- The tables with missing values as null. A NaN prints as one of the markers.
raw_notices AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM tender_notice),

raw_publications AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM publications),

raw_awards AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM awards),

raw_starts AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM contract_start),

raw_subcontracts AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM subcontracts),

raw_progress AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM progress_states),

raw_suspensions AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM suspensions),

raw_variants AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM variants),

raw_ends AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM contract_end),

raw_testing AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM testing),

raw_operators AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM economic_operator),

raw_categories AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM work_category),

raw_authorities AS (SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM contracting_authorities),

listed AS (SELECT cig_ted AS case_id FROM listed_ids WHERE cig_ted NOT IN (FROM markers)),

-- The saved log's distinct rows, as they read from text and as they stand.
text_log AS (SELECT DISTINCT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM saved_log),

distinct_log AS (SELECT DISTINCT * REPLACE (IF(isnan(importo_lotto), NULL, importo_lotto) AS importo_lotto) FROM saved_log),

ordered_events AS (
    SELECT case_id, event_name, event_timestamp,
           row_number() OVER along AS position,
           lag(event_name) OVER along AS previous_event,
           lead(event_name) OVER along AS next_event,
           epoch(event_timestamp - lag(event_timestamp) OVER along) / 86400 AS wait_days
    FROM (SELECT DISTINCT case_id, event_name, event_timestamp FROM saved_log) LEFT JOIN lifecycle USING (event_name)
    WINDOW along AS (PARTITION BY case_id ORDER BY event_timestamp, life_rank, event_name)
),

case_traces AS (
    SELECT case_id,
           string_agg(event_name, ',' ORDER BY position) FILTER (event_name IS DISTINCT FROM previous_event) AS trace,
           epoch(max(event_timestamp) - min(event_timestamp)) / 86400 AS days
    FROM ordered_events GROUP BY case_id
),

clean_notices AS (
    SELECT * REPLACE (
               replace(settore, 'SETTORI ', '') AS settore,
               sezione_regionale.replace('SEZIONE REGIONALE  ', '').replace('SEZIONE REGIONALE ', '')
                                .replace('PROVINCIA AUTONOMA DI', 'PA') AS sezione_regionale,
               oggetto_principale_contratto.replace('FORNITURE', 'U').replace('SERVIZI', 'S')
                                           .replace('LAVORI', 'W') AS oggetto_principale_contratto),
           left(cod_cpv, 2) AS cpv_division,
           IF(cig_accordo_quadro IS NULL, '0', '1') AS accordo_quadro
    FROM (SELECT DISTINCT * FROM raw_notices)
),

kept_notices AS (
    FROM clean_notices
    WHERE settore = 'ORDINARI' AND accordo_quadro = '0'
      AND cod_tipo_scelta_contraente IN ('1', '4', '6', '8', '24', '27', '34')
      AND cod_modalita_realizzazione IN ('1', '7', '11')
      AND anno_pubblicazione IN ('2016', '2017', '2018', '2019', '2020', '2021', '2022')
),

later_dates AS (
    SELECT cig, 'PUBLICATIONS-EU' AS event_name, data_guce AS date_text FROM (SELECT DISTINCT * FROM raw_publications)
    UNION ALL SELECT cig, 'PUBLICATIONS-IT', data_guri FROM (SELECT DISTINCT * FROM raw_publications)
    UNION ALL SELECT cig, 'AWARDS', data_aggiudicazione_definitiva FROM (SELECT DISTINCT * FROM raw_awards)
    UNION ALL SELECT cig, 'CONTRACT_START', data_stipula_contratto FROM (SELECT DISTINCT * FROM raw_starts)
    UNION ALL SELECT cig, 'SUBCONTRACTS', data_autorizzazione FROM (SELECT DISTINCT * FROM raw_subcontracts)
    UNION ALL SELECT cig, 'PROGRESS_STATES', data_emissione_sal FROM (SELECT DISTINCT * FROM raw_progress)
    UNION ALL SELECT cig, 'SUSPENSIONS', data_sospensione FROM (SELECT DISTINCT * FROM raw_suspensions)
    UNION ALL SELECT cig, 'REPRISE', data_ripresa FROM (SELECT DISTINCT * FROM raw_suspensions)
    UNION ALL SELECT cig, 'VARIANTS', data_approvazione_variante FROM (SELECT DISTINCT * FROM raw_variants)
    UNION ALL SELECT cig, 'CONTRACT_END', data_effettiva_ultimazione FROM (SELECT DISTINCT * FROM raw_ends)
    UNION ALL SELECT cig, 'TESTING', data_cert_collaudo FROM (SELECT DISTINCT * FROM raw_testing)
),

-- Every valid date of the catalogue: one that prints back as it was written.
valid_dates AS (
    SELECT date_text, try_cast(date_text AS TIMESTAMP) AS parsed
    FROM (SELECT date_text FROM later_dates
          UNION SELECT data_pubblicazione FROM tender_notice
          UNION SELECT data_termine_contrattuale FROM contract_start)
    WHERE date_text IN (strftime(parsed, '%Y-%m-%d'), strftime(parsed, '%Y-%m-%d %H:%M:%S'))
      AND year(parsed) BETWEEN 1678 AND 2261
),

source_events AS (
    SELECT cig AS case_id, 'TENDER_NOTICE' AS event_name, parsed AS event_timestamp, oggetto_principale_contratto,
           accordo_quadro, importo_lotto, cpv_division, sezione_regionale, cod_tipo_scelta_contraente,
           cod_modalita_realizzazione
    FROM kept_notices JOIN valid_dates ON date_text = data_pubblicazione WHERE cig IS NOT NULL
    UNION ALL BY NAME
    SELECT cig AS case_id, event_name, parsed AS event_timestamp
    FROM later_dates JOIN valid_dates USING (date_text) WHERE cig IS NOT NULL
),

built_log AS (
    WITH numbered AS (
        SELECT *, row_number() OVER (
                   PARTITION BY case_id
                   ORDER BY event_timestamp, life_rank, oggetto_principale_contratto, accordo_quadro, importo_lotto,
                            cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione) AS n
        FROM source_events JOIN lifecycle USING (event_name)
        WHERE case_id IN (SELECT cig FROM kept_notices)
    ), filled AS (
        SELECT case_id, event_name, event_timestamp,
               coalesce(last_value(COLUMNS('^((ogg|acc|imp|cpv|sez|cod).*)') IGNORE NULLS) OVER earlier,
                        first_value(COLUMNS('^((ogg|acc|imp|cpv|sez|cod).*)') IGNORE NULLS) OVER later) AS "\1",
               count(*) OVER (PARTITION BY case_id) AS case_len
        FROM numbered
        WINDOW earlier AS (PARTITION BY case_id ORDER BY n),
               later AS (PARTITION BY case_id ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        QUALIFY first_value(event_name) OVER earlier = 'TENDER_NOTICE'
    )
    FROM filled WHERE sezione_regionale IS DISTINCT FROM 'NON CLASSIFICATO'
),

numbered_log AS (
    SELECT row_number() OVER (
               ORDER BY case_id, event_timestamp, life_rank, event_name, oggetto_principale_contratto, accordo_quadro,
                        importo_lotto, cpv_division, sezione_regionale, cod_tipo_scelta_contraente,
                        cod_modalita_realizzazione, case_len) AS position,
           * EXCLUDE (life_rank)
    FROM distinct_log LEFT JOIN lifecycle USING (event_name)
),

filled_log AS (
    SELECT case_id, event_name, event_timestamp,
           coalesce(last_value(COLUMNS('^((ogg|acc|imp|cpv|sez|cod).*)') IGNORE NULLS) OVER earlier,
                    first_value(COLUMNS('^((ogg|acc|imp|cpv|sez|cod).*)') IGNORE NULLS) OVER later) AS "\1",
           case_len
    FROM numbered_log
    WINDOW earlier AS (PARTITION BY case_id ORDER BY position),
           later AS (PARTITION BY case_id ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),

-- Durations, by trying every number of months.
case_spans AS (
    SELECT case_id, start_time, end_time,
           len([m FOR m IN range(1, date_diff('month', start_time, end_time) + 2)
                IF start_time + to_months(m::INT) <= end_time]) AS whole_months,
           (30 * whole_months + floor(epoch(end_time - (start_time + to_months(whole_months::INT))) / 86400)) / 30
               AS duration_months
    FROM (SELECT case_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time FROM saved_log GROUP BY ALL)
),

duration_by_type AS (
    SELECT oggetto_principale_contratto, count(*) AS case_len,
           round_even(avg(duration_months) * 100, 0) / 100 AS mean_duration,
           round_even(round(median(duration_months) * 100, 6), 0) / 100 AS median_duration,
           round_even(stddev_samp(duration_months) * 100, 0) / 100 AS std_dev_duration
    FROM (SELECT DISTINCT case_id, oggetto_principale_contratto FROM text_log) JOIN case_spans USING (case_id)
    WHERE oggetto_principale_contratto IS NOT NULL GROUP BY ALL
),

earliest_values AS (
    SELECT case_id,
           any_value(oggetto_principale_contratto ORDER BY event_timestamp, oggetto_principale_contratto)
               AS oggetto_principale_contratto,
           any_value(sezione_regionale ORDER BY event_timestamp, sezione_regionale) AS sezione_regionale,
           any_value(cod_tipo_scelta_contraente ORDER BY event_timestamp, cod_tipo_scelta_contraente)
               AS cod_tipo_scelta_contraente
    FROM saved_log GROUP BY case_id
),

-- Each source row as a map from column name to text, so that all tables share one shape.
source_rows AS (
    SELECT 'tender_notice' AS table_name, cig, t::MAP(VARCHAR, VARCHAR) AS cells FROM raw_notices t
    UNION ALL SELECT 'publications', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_publications t
    UNION ALL SELECT 'awards', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_awards t
    UNION ALL SELECT 'contract_start', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_starts t
    UNION ALL SELECT 'subcontracts', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_subcontracts t
    UNION ALL SELECT 'progress_states', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_progress t
    UNION ALL SELECT 'suspensions', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_suspensions t
    UNION ALL SELECT 'variants', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_variants t
    UNION ALL SELECT 'contract_end', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_ends t
    UNION ALL SELECT 'testing', cig, t::MAP(VARCHAR, VARCHAR) FROM raw_testing t
),

profiled_rows AS (
    SELECT DISTINCT table_name, cells FROM source_rows WHERE table_name != 'tender_notice'
    UNION ALL SELECT 'tender_notice', t::MAP(VARCHAR, VARCHAR) FROM clean_notices t
)
