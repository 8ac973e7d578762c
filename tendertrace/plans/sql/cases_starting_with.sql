FROM distinct_log WHERE case_id IN (SELECT case_id FROM ordered_events WHERE position = 1 AND event_name = 'TENDER_NOTICE')
