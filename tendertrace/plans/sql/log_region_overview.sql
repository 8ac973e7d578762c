SELECT grouping(sezione_regionale) = 1 AS is_total, sezione_regionale, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM distinct_log GROUP BY ROLLUP (sezione_regionale)
