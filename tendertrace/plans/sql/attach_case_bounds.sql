SELECT distinct_log.*, start_time, end_time FROM distinct_log JOIN case_spans USING (case_id)
