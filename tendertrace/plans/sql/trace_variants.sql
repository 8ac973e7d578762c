SELECT trace, row_number() OVER (ORDER BY count(*) DESC, trace) AS trace_rank, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER () AS case_share, avg(days) AS mean_days
FROM case_traces GROUP BY trace
