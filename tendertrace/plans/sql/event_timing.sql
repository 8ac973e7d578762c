SELECT case_id, event_name, event_timestamp, position, previous_event, wait_days, start_time, end_time,
       epoch(event_timestamp - start_time) / 86400 AS elapsed_days, epoch(end_time - event_timestamp) / 86400 AS remaining_days
FROM ordered_events JOIN case_spans USING (case_id)
