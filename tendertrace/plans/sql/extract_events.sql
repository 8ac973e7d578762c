FROM source_events WHERE event_name = 'TENDER_NOTICE'
