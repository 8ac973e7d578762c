WITH states AS (
    SELECT cig, parsed AS valid_from, importo_lotto, oggetto_principale_contratto, sezione_regionale,
           (importo_lotto, oggetto_principale_contratto, sezione_regionale) AS state
    FROM clean_notices JOIN valid_dates ON date_text = data_pubblicazione WHERE cig IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cig, parsed ORDER BY importo_lotto, oggetto_principale_contratto, sezione_regionale) = 1
)
SELECT cig, row_number() OVER along AS version, importo_lotto, oggetto_principale_contratto, sezione_regionale,
       valid_from, lead(valid_from) OVER along AS valid_to
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cig ORDER BY valid_from))
WINDOW along AS (PARTITION BY cig ORDER BY valid_from)
