SELECT a.event_name AS from_event, b.event_name AS to_event, count(*) AS n_pairs, count(DISTINCT case_id) AS n_cases
FROM ordered_events a JOIN ordered_events b USING (case_id) WHERE a.position < b.position GROUP BY ALL
