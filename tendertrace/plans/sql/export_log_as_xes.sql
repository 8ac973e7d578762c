SELECT case_id, position, event_name, event_timestamp, firsts.* EXCLUDE (case_id)
FROM ordered_events
JOIN (SELECT case_id, any_value(COLUMNS('^((ogg|acc|imp|cpv|sez|cod).*)') ORDER BY position) AS "\1"
      FROM numbered_log GROUP BY case_id) AS firsts USING (case_id)
