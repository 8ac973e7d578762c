SELECT IF(importo_lotto > 215000, 'above', 'below') AS side, *
FROM distinct_log WHERE importo_lotto IS NOT NULL AND sezione_regionale IN (FROM regions)
