SELECT DISTINCT case_id FROM built_log
