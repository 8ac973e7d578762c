WITH years AS (
    SELECT case_id, year(start_time)::INT AS start_year FROM case_spans
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY start_year) AS share
    FROM (SELECT start_year, previous_event, event_name, count(DISTINCT case_id) AS n
          FROM ordered_events JOIN years USING (case_id) WHERE position > 1 GROUP BY ALL)
), linked AS (
    SELECT start_year, sum(n)::BIGINT AS n_links, lag(start_year) OVER (ORDER BY start_year) AS previous_year
    FROM shares GROUP BY start_year
), compared AS (
    SELECT start_year, sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS distance,
           count(*) FILTER (share_before IS NULL) AS new_pairs
    FROM shares FULL JOIN (SELECT l.start_year, previous_event, event_name, share AS share_before
                           FROM linked l JOIN shares s ON s.start_year = l.previous_year)
         USING (start_year, previous_event, event_name)
    GROUP BY ALL
)
SELECT l.start_year, n_cases, n_links, previous_year, distance, new_pairs
FROM linked l JOIN (SELECT start_year, count(*) AS n_cases FROM years GROUP BY ALL) USING (start_year)
LEFT JOIN compared c ON c.start_year = l.start_year AND previous_year IS NOT NULL
