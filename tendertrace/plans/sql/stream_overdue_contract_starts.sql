SELECT case_id, min(event_timestamp) FILTER (event_name = 'AWARDS') AS awarded_at, awarded_at + INTERVAL 60 DAY AS deadline,
       min(event_timestamp) FILTER (event_name = 'CONTRACT_START') AS signed_at,
       IF(signed_at IS NULL, 'unsigned', 'signed_late') AS status
FROM saved_log GROUP BY case_id
HAVING deadline < (SELECT max(event_timestamp) FROM saved_log) AND (signed_at IS NULL OR signed_at > deadline)
