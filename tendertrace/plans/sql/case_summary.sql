SELECT case_id, arg_min(event_name, position) AS first_event, arg_max(event_name, position) AS last_event,
       start_time, end_time, count(*) AS n_events, duration_months
FROM ordered_events JOIN case_spans USING (case_id) GROUP BY ALL
