SELECT IF(sezione_regionale = 'CENTRALE', 'central', 'regional') AS scope,
       IF(importo_lotto > threshold, 'above', 'below') AS side, distinct_log.*
FROM distinct_log JOIN thresholds USING (oggetto_principale_contratto)
WHERE importo_lotto IS NOT NULL
  AND sezione_regionale IN (SELECT replace(name, 'PROVINCIA AUTONOMA DI', 'PA') FROM regions UNION SELECT 'CENTRALE')
