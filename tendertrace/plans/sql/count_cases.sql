SELECT count(*) AS n_rows, count(DISTINCT case_id) AS n_cases FROM saved_log
