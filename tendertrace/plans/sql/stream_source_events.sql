SELECT DISTINCT cig AS case_id, event_name, parsed AS event_timestamp
FROM (FROM later_dates UNION ALL SELECT cig, 'TENDER_NOTICE', data_pubblicazione FROM raw_notices)
JOIN valid_dates USING (date_text) WHERE cig IS NOT NULL
