SELECT DISTINCT case_id, oggetto_principale_contratto, duration_months
FROM saved_log JOIN case_spans USING (case_id) WHERE oggetto_principale_contratto IS NOT NULL
