WITH places AS (
    SELECT case_id, min(position) FILTER (event_name = 'AWARDS') AS first_award,
           min(position) FILTER (event_name = 'CONTRACT_START') AS first_start,
           max(position) FILTER (event_name = 'REPRISE') AS last_reprise,
           min(position) FILTER (event_name = 'CONTRACT_END') AS first_end
    FROM ordered_events GROUP BY ALL
), checked AS (
    SELECT case_id, event_timestamp, unnest([
        IF(position = 1 AND event_name != 'TENDER_NOTICE', 'notice_not_first', NULL),
        IF(event_name = 'CONTRACT_START' AND (first_award < position) IS NOT TRUE, 'start_without_award', NULL),
        IF(event_name = 'PROGRESS_STATES' AND (first_start < position) IS NOT TRUE, 'progress_without_start', NULL),
        IF(event_name = 'SUSPENSIONS' AND (last_reprise > position) IS NOT TRUE, 'suspension_not_resumed', NULL),
        IF(event_name != 'TESTING' AND first_end < position, 'activity_after_end', NULL)]) AS rule
    FROM ordered_events JOIN places USING (case_id)
)
SELECT case_id, rule, count(*) AS n_offending, min(event_timestamp) AS first_time FROM checked WHERE rule IS NOT NULL GROUP BY ALL
