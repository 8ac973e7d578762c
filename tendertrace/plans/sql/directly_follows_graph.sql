SELECT previous_event AS from_event, event_name AS to_event, count(*) AS n_steps, count(DISTINCT case_id) AS n_cases,
       avg(wait_days) AS mean_days, median(wait_days) AS median_days, max(wait_days) AS max_days
FROM ordered_events WHERE position > 1 GROUP BY ALL
