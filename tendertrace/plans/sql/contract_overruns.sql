SELECT cig, awarded, paid, paid / awarded AS paid_ratio, (ended - due)::INT AS delay_days, coalesce(n, 0) AS n_variants
FROM (SELECT cig, first(importo_aggiudicazione ORDER BY id_aggiudicazione DESC, importo_aggiudicazione DESC) AS awarded
      FROM raw_awards WHERE cig IS NOT NULL AND importo_aggiudicazione > 0 GROUP BY ALL)
LEFT JOIN (SELECT cig, sum(importo_sal) AS paid FROM (SELECT DISTINCT * FROM raw_progress) GROUP BY ALL) USING (cig)
LEFT JOIN (SELECT cig, max(parsed)::DATE AS due
           FROM raw_starts JOIN valid_dates ON date_text = data_termine_contrattuale GROUP BY ALL) USING (cig)
LEFT JOIN (SELECT cig, max(parsed)::DATE AS ended
           FROM raw_ends JOIN valid_dates ON date_text = data_effettiva_ultimazione GROUP BY ALL) USING (cig)
LEFT JOIN (SELECT cig, count(*) AS n FROM (SELECT DISTINCT * FROM raw_variants) GROUP BY ALL) USING (cig)
