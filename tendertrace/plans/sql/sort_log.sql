FROM numbered_log
