FROM clean_notices
