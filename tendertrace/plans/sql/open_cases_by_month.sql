WITH cases AS (
    SELECT DISTINCT case_id, oggetto_principale_contratto,
           date_trunc('month', start_time) AS opened, date_trunc('month', end_time) AS closed
    FROM saved_log JOIN case_spans USING (case_id)
), months AS (
    SELECT oggetto_principale_contratto, unnest(generate_series(min(opened), max(closed), INTERVAL 1 MONTH))::DATE AS month_start
    FROM cases GROUP BY oggetto_principale_contratto
)
SELECT oggetto_principale_contratto, month_start, count(*) FILTER (opened = month_start) AS n_opened,
       count(*) FILTER (closed = month_start) AS n_closed, count(*) FILTER (month_start BETWEEN opened AND closed) AS n_open
FROM months JOIN cases USING (oggetto_principale_contratto) GROUP BY ALL
