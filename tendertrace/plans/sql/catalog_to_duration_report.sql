WITH bounds AS (
    SELECT case_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time
    FROM built_log WHERE case_id IN (FROM listed) GROUP BY ALL
), spans AS (
    SELECT case_id,
           len([m FOR m IN range(1, date_diff('month', start_time, end_time) + 2)
                IF start_time + to_months(m::INT) <= end_time]) AS whole_months,
           whole_months + floor(epoch(end_time - (start_time + to_months(whole_months::INT))) / 86400) / 30 AS months
    FROM bounds
)
SELECT oggetto_principale_contratto, count(*) AS case_len,
       round_even(avg(months) * 100, 0) / 100 AS mean_duration,
       round_even(round(median(months) * 100, 6), 0) / 100 AS median_duration,
       round_even(stddev_samp(months) * 100, 0) / 100 AS std_dev_duration
FROM (SELECT DISTINCT case_id, oggetto_principale_contratto FROM built_log) JOIN spans USING (case_id)
WHERE oggetto_principale_contratto NOT IN (FROM markers) GROUP BY ALL
