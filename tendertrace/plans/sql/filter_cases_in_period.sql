SELECT case_id, event_name, event_timestamp,
       event_timestamp >= '2020-03-01' AND event_timestamp < '2021-03-01' AS in_period,
       bool_and(in_period) OVER (PARTITION BY case_id) AS case_contained
FROM ordered_events JOIN case_spans USING (case_id)
WHERE start_time < '2021-03-01' AND end_time >= '2020-03-01'
