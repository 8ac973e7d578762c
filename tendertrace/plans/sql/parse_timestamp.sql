SELECT date_text, parsed AS event_timestamp
FROM (SELECT date_text FROM later_dates UNION SELECT data_pubblicazione FROM raw_notices)
LEFT JOIN valid_dates USING (date_text) WHERE date_text IS NOT NULL
