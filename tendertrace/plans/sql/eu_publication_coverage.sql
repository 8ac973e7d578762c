WITH cases AS (
    SELECT DISTINCT case_id, sezione_regionale, year(start_time)::INT AS start_year,
           case_id IN (SELECT case_id FROM saved_log WHERE event_name = 'PUBLICATIONS-EU') AS is_published,
           case_id IN (FROM listed) AS is_listed
    FROM distinct_log JOIN thresholds USING (oggetto_principale_contratto) JOIN case_spans USING (case_id)
    WHERE importo_lotto > threshold
)
SELECT sezione_regionale, start_year, count(*) AS n_cases, count(*) FILTER (is_published) AS n_published,
       count(*) FILTER (is_listed) AS n_listed, count(*) FILTER (NOT is_published AND NOT is_listed) AS n_neither,
       n_listed / n_cases AS listed_share
FROM cases GROUP BY sezione_regionale, start_year
