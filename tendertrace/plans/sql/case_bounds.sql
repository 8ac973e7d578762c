SELECT case_id, start_time, end_time FROM case_spans
