WITH taken AS (
    SELECT case_id, oggetto_principale_contratto AS stratum FROM earliest_values JOIN case_spans USING (case_id)
    QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY start_time, case_id) % 20 = 1
)
SELECT stratum, distinct_log.* FROM distinct_log JOIN taken USING (case_id)
