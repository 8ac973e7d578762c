FROM distinct_log
WHERE case_id IN (SELECT case_id FROM ordered_events WHERE previous_event IS NULL AND event_name = 'TENDER_NOTICE')
  AND case_id IN (SELECT case_id FROM ordered_events WHERE next_event IS NULL AND event_name = 'CONTRACT_END')
