SELECT case_id, arg_max(event_name, position) AS last_event, max(event_timestamp) AS last_time,
       floor(epoch(TIMESTAMP '2023-01-01' - last_time) / 86400)::INT AS idle_days,
       count(DISTINCT (event_name, event_timestamp)) AS n_events,
       any_value(importo_lotto ORDER BY event_timestamp DESC, importo_lotto DESC) AS importo_lotto
FROM numbered_log WHERE event_timestamp < '2023-01-01' GROUP BY case_id
HAVING NOT bool_or(event_name IN ('CONTRACT_END', 'TESTING')) AND epoch(TIMESTAMP '2023-01-01' - last_time) > 365 * 86400
