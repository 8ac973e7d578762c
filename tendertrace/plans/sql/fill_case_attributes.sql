FROM filled_log
