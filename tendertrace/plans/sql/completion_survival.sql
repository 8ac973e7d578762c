WITH observed AS (
    FROM saved_log WHERE event_timestamp < '2025-01-01'
), contracts AS (
    SELECT *, (SELECT min(event_timestamp) FROM observed o
               WHERE o.case_id = s.case_id AND event_name = 'CONTRACT_END' AND event_timestamp >= signed) AS ended
    FROM (SELECT case_id, min(event_timestamp) AS signed FROM observed WHERE event_name = 'CONTRACT_START' GROUP BY ALL) s
), periods AS (
    SELECT oggetto_principale_contratto,
           floor(epoch(coalesce(ended, TIMESTAMP '2025-01-01') - signed) / 86400 / 30)::INT AS period,
           count(ended) AS n_ended, count(*) - count(ended) AS n_censored
    FROM contracts JOIN (SELECT DISTINCT case_id, oggetto_principale_contratto FROM observed) USING (case_id)
    WHERE oggetto_principale_contratto IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT oggetto_principale_contratto, period,
           (sum(n_ended + n_censored) OVER (PARTITION BY oggetto_principale_contratto ORDER BY period DESC))::BIGINT AS at_risk,
           n_ended, n_censored
    FROM periods
)
SELECT *, product(1 - n_ended / at_risk) OVER (PARTITION BY oggetto_principale_contratto ORDER BY period) AS survival FROM risks
