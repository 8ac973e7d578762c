SELECT *, count(*) OVER (PARTITION BY case_id) AS case_len FROM (SELECT DISTINCT * EXCLUDE (case_len) FROM distinct_log)
