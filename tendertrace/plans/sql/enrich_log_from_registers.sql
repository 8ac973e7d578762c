WITH buyers AS (SELECT cig AS case_id, min(cf_amministrazione_appaltante) AS buyer FROM raw_notices GROUP BY cig)
SELECT built_log.*, buyer AS cf_amministrazione_appaltante,
       (SELECT min(natura_giuridica_codice) FROM raw_authorities WHERE codice_fiscale = buyer) AS natura_giuridica_codice,
       (SELECT min(id_categoria) FROM raw_categories WHERE cig = case_id AND cod_tipo_categoria = 'P') AS id_categoria,
       (SELECT count(DISTINCT codice_fiscale) FROM raw_operators WHERE cig = case_id) AS n_firms
FROM built_log JOIN buyers USING (case_id)
