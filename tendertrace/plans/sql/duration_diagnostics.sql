SELECT count(*) AS n_rows, avg(d) AS mean_duration, stddev_samp(d) AS std_duration, min(d) AS min_duration,
       quantile_cont(d, 0.25) AS p25_duration, quantile_cont(d, 0.5) AS p50_duration,
       quantile_cont(d, 0.75) AS p75_duration, max(d) AS max_duration,
       count(*) FILTER (d <= 0) AS nonpositive_rows, nonpositive_rows > 0 AS has_nonpositive
FROM (SELECT duration_months AS d FROM distinct_log JOIN case_spans USING (case_id))
