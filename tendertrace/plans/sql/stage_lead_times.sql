WITH milestones AS (
    SELECT case_id, event_name, min(event_timestamp) AS reached FROM saved_log GROUP BY ALL
), leads AS (
    SELECT a.case_id, stage, epoch(b.reached - a.reached) / 86400 AS days
    FROM (VALUES ('award', 'TENDER_NOTICE', 'AWARDS'), ('signing', 'AWARDS', 'CONTRACT_START'),
                 ('execution', 'CONTRACT_START', 'CONTRACT_END'), ('acceptance', 'CONTRACT_END', 'TESTING'))
         AS stages(stage, opens, closes)
    JOIN milestones a ON a.event_name = opens
    JOIN milestones b ON b.event_name = closes AND b.case_id = a.case_id
)
SELECT cod_tipo_scelta_contraente, stage, count(*) FILTER (days >= 0) AS n_cases, count(*) FILTER (days < 0) AS n_reversed,
       avg(days) FILTER (days >= 0) AS mean_days, median(days) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM leads JOIN earliest_values USING (case_id) GROUP BY ALL
