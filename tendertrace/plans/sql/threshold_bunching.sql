WITH counts AS (
    SELECT oggetto_principale_contratto, bin::INT AS bin,
           count(importo_lotto) FILTER ((bin = -20 OR importo_lotto > threshold + (bin - 1) * threshold / 100)
                                    AND (bin = 21 OR importo_lotto <= threshold + bin * threshold / 100)) AS n_lots
    FROM (SELECT *, unnest(range(-20, 22)) AS bin FROM thresholds)
    LEFT JOIN (SELECT DISTINCT case_id, oggetto_principale_contratto, importo_lotto FROM distinct_log WHERE importo_lotto > 0)
         USING (oggetto_principale_contratto)
    GROUP BY ALL
)
SELECT *, n_lots / nullif(sum(n_lots) OVER (PARTITION BY oggetto_principale_contratto), 0) AS share FROM counts
