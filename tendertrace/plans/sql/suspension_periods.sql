-- Suspensions that have the same next reprise form one period.
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY min(s.position)) AS period_no,
       min(s.event_timestamp) AS suspended_at, r.event_timestamp AS resumed_at, count(*) AS n_suspensions,
       epoch(resumed_at - suspended_at) / 86400 AS days
FROM (FROM ordered_events WHERE event_name = 'SUSPENSIONS') s
ASOF LEFT JOIN (FROM ordered_events WHERE event_name = 'REPRISE') r(of_case) ON of_case = case_id AND s.position < r.position
GROUP BY case_id, resumed_at
