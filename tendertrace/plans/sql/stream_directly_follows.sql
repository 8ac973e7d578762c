SELECT previous_event AS from_event, event_name AS to_event, count(*) AS n_steps FROM ordered_events GROUP BY ALL
UNION ALL
SELECT event_name, next_event, count(*) FROM ordered_events WHERE next_event IS NULL GROUP BY ALL
