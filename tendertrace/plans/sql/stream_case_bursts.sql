SELECT case_id, min(event_timestamp) AS burst_start, max(event_timestamp) AS burst_end, count(*) AS n_events
FROM (SELECT *, count(*) FILTER (wait_days > 90) OVER (PARTITION BY case_id ORDER BY position) AS burst FROM ordered_events)
GROUP BY case_id, burst
