FROM distinct_log
