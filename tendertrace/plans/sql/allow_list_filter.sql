FROM kept_notices
