SELECT oggetto_principale_contratto, side, count(*) AS n_cases,
       avg(duration_months) AS mean_duration, median(duration_months) AS median_duration
FROM (SELECT DISTINCT case_id, oggetto_principale_contratto, IF(importo_lotto > threshold, 'above', 'below') AS side
      FROM distinct_log JOIN thresholds USING (oggetto_principale_contratto) WHERE importo_lotto IS NOT NULL)
JOIN case_spans USING (case_id) GROUP BY ALL
