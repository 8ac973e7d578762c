WITH ids AS (
    SELECT *, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical
    FROM (SELECT case_id AS id, count(*) AS n_listed FROM listed GROUP BY ALL)
    FULL JOIN (SELECT case_id AS id, count(*) AS n_logged FROM saved_log GROUP BY ALL) USING (id)
)
SELECT id, CASE WHEN n_logged IS NULL THEN 'list_only' WHEN n_listed IS NULL THEN 'log_only' ELSE 'both' END AS status,
       coalesce(n_listed, 0) AS times_listed, coalesce(n_logged, 0) AS log_rows,
       IF(n_logged IS NULL, meant, NULL) AS suggested_case_id
FROM ids LEFT JOIN (SELECT canonical, min(id) AS meant FROM ids WHERE n_logged > 0 GROUP BY ALL) USING (canonical)
