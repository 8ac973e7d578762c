FROM source_events WHERE case_id IN (SELECT cig FROM kept_notices)
