SELECT case_id, arg_min(event_name, position) AS first_event, arg_max(event_name, position) AS last_event
FROM ordered_events GROUP BY ALL
