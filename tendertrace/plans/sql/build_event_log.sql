FROM built_log
