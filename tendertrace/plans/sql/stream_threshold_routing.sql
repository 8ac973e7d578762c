SELECT CASE WHEN importo_lotto > threshold THEN 'above' WHEN importo_lotto <= threshold THEN 'below' ELSE 'unrouted' END AS side,
       distinct_log.*
FROM distinct_log LEFT JOIN thresholds USING (oggetto_principale_contratto) WHERE case_id IN (FROM listed)
