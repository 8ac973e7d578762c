SELECT DISTINCT *, IF(case_id IN (SELECT case_id FROM saved_log), 'replaced', 'added') AS origin FROM built_log
UNION ALL
SELECT *, 'kept' FROM distinct_log ANTI JOIN built_log USING (case_id)
