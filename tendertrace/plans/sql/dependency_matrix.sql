WITH cells AS (
    SELECT event_a, event_b,
           (SELECT count(*) FROM ordered_events WHERE event_name = event_a AND next_event = event_b) AS n_ab,
           (SELECT count(*) FROM ordered_events WHERE event_name = event_b AND next_event = event_a) AS n_ba,
           (SELECT count(*) FROM ordered_events
            WHERE previous_event = event_a AND event_name = event_b AND next_event = event_a) AS n_aba
    FROM (SELECT event_name AS event_a, unnest(names) AS event_b
          FROM (SELECT event_name, list(event_name) OVER () AS names FROM saved_log GROUP BY event_name))
)
SELECT *,
       CASE WHEN n_ab > 0 AND n_ba > 0 THEN 'parallel' WHEN n_ab > 0 THEN 'causes'
            WHEN n_ba > 0 THEN 'caused_by' ELSE 'unrelated' END AS relation,
       IF(event_a = event_b, n_ab / (n_ab + 1), (n_ab - n_ba) / (n_ab + n_ba + 1)) AS dependency
FROM cells
