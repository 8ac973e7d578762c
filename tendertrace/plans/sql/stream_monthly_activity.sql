SELECT date_trunc('month', event_timestamp)::DATE AS month_start, event_name, count(*) AS n_events, count(DISTINCT case_id) AS n_cases
FROM ordered_events GROUP BY ALL
