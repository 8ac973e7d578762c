SELECT IF(COLUMNS('(.*)')::VARCHAR IN (FROM markers), NULL, COLUMNS('(.*)')) AS "\1" FROM numbered_log
