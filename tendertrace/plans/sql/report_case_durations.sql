FROM duration_by_type
