SELECT grouping(oggetto_principale_contratto, sezione_regionale, start_year)::INT AS level,
       oggetto_principale_contratto, sezione_regionale, start_year, count(*) AS n_cases,
       avg(duration_months) AS mean_duration, median(duration_months) AS median_duration,
       quantile_cont(duration_months, 0.9) AS p90_duration
FROM earliest_values JOIN (SELECT *, year(start_time)::INT AS start_year FROM case_spans) USING (case_id)
GROUP BY CUBE (oggetto_principale_contratto, sezione_regionale, start_year) HAVING count(*) > 0
