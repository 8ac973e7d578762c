FROM distinct_log WHERE sezione_regionale IN (FROM regions)
