SELECT event_name, sum(n)::BIGINT AS n_events, count(*) AS n_cases, count(*) FILTER (starts) AS n_starts,
       count(*) FILTER (ends) AS n_ends, count(*) FILTER (n > 1) AS n_rework_cases, max(n) AS max_per_case,
       count(*) / (SELECT count(DISTINCT case_id) FROM saved_log) AS case_share
FROM (SELECT case_id, event_name, count(*) AS n, bool_or(position = 1) AS starts, bool_or(next_event IS NULL) AS ends
      FROM ordered_events GROUP BY ALL)
GROUP BY event_name
