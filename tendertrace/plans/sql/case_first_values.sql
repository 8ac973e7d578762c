SELECT case_id, any_value(COLUMNS('^((eve|ogg|acc|imp|cpv|sez|cod).*)') ORDER BY position) AS "\1"
FROM numbered_log GROUP BY case_id
