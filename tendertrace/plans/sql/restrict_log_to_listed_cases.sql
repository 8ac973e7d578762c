FROM text_log WHERE case_id IN (FROM listed)
