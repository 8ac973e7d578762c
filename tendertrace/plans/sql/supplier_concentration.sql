WITH buyers AS (SELECT cig, min(cf_amministrazione_appaltante) AS buyer FROM raw_notices GROUP BY cig),
amounts AS (
    SELECT cig, first(importo_aggiudicazione ORDER BY id_aggiudicazione DESC, importo_aggiudicazione DESC) AS amount
    FROM raw_awards WHERE importo_aggiudicazione > 0 GROUP BY cig
), parts AS (
    SELECT buyer, cig, firm, amount / count(*) OVER (PARTITION BY cig) AS part
    FROM (SELECT DISTINCT cig, codice_fiscale AS firm FROM raw_operators) JOIN buyers USING (cig) JOIN amounts USING (cig)
    WHERE buyer IS NOT NULL AND firm IS NOT NULL
), totals AS (SELECT buyer, count(DISTINCT cig) AS n_tenders, sum(part) AS total_awarded FROM parts GROUP BY buyer)
SELECT buyer AS cf_amministrazione_appaltante, n_tenders, count(*) AS n_firms, total_awarded,
       max(takings / total_awarded) AS top_share, sum((takings / total_awarded) ** 2) AS concentration
FROM (SELECT buyer, sum(part) AS takings FROM parts GROUP BY buyer, firm) JOIN totals USING (buyer)
GROUP BY buyer, n_tenders, total_awarded
