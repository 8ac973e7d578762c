WITH lots AS (
    SELECT cig, cf_amministrazione_appaltante, n.oggetto_principale_contratto, threshold,
           min(parsed)::DATE AS lot_day, max(importo_lotto) AS amount
    FROM raw_notices n JOIN valid_dates ON date_text = data_pubblicazione JOIN thresholds ON label = n.oggetto_principale_contratto
    WHERE cig IS NOT NULL AND importo_lotto > 0 GROUP BY ALL HAVING amount <= threshold
)
SELECT cf_amministrazione_appaltante, oggetto_principale_contratto, last_day,
       count(*) AS n_lots, sum(round(amount * 100)::BIGINT)::BIGINT AS total_cents
FROM (SELECT DISTINCT cf_amministrazione_appaltante, oggetto_principale_contratto, lot_day AS last_day FROM lots)
JOIN lots USING (cf_amministrazione_appaltante, oggetto_principale_contratto)
WHERE lot_day BETWEEN last_day - 29 AND last_day GROUP BY ALL HAVING total_cents > 100 * max(threshold)
