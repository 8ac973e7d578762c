SELECT case_id,
       CASE WHEN bool_or(event_name IN ('CONTRACT_END', 'TESTING')) THEN 'finished'
            WHEN arg_max(event_name, position) FILTER (event_name IN ('SUSPENSIONS', 'REPRISE')) = 'SUSPENSIONS' THEN 'suspended'
            WHEN bool_or(event_name = 'CONTRACT_START') THEN 'running'
            WHEN bool_or(event_name = 'AWARDS') THEN 'awarded' ELSE 'open' END AS status,
       min(event_timestamp) AS start_time, arg_max(event_name, position) AS current_event,
       max(event_timestamp) AS current_since, count(*) AS n_events
FROM ordered_events GROUP BY case_id
