WITH counts AS (
    SELECT table_name, key AS column_name, value, count(*) AS n_rows
    FROM (SELECT table_name, unnest(map_entries(cells), recursive := true) FROM profiled_rows)
    WHERE value IS NOT NULL
      AND (key = 'cig' AND table_name = 'tender_notice' OR key IN (
          'oggetto_principale_contratto', 'accordo_quadro', 'stato', 'settore', 'cod_tipo_scelta_contraente',
          'tipo_scelta_contraente', 'cod_modalita_realizzazione', 'modalita_realizzazione', 'sezione_regionale',
          'anno_pubblicazione', 'cpv_division', 'flag_prevalente', 'criterio_aggiudicazione', 'cod_categoria',
          'descrizione_categoria', 'descrizione_motivo', 'cod_motivo_variante', 'motivo_variante',
          'cod_motivo_risoluzione', 'motivo_risoluzione', 'cod_motivo_interruzione_anticipata',
          'motivo_interruzione_anticipata', 'esito_collaudo'))
    GROUP BY ALL
)
SELECT *, round_even(n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) * 100 * 100, 0) / 100 AS frequency_pct
FROM counts
