WITH register_rows AS (
    SELECT 'economic_operator' AS table_name, t::MAP(VARCHAR, VARCHAR) AS cells FROM raw_operators t
    UNION SELECT 'work_category', t::MAP(VARCHAR, VARCHAR) FROM raw_categories t
    UNION SELECT 'contracting_authorities', t::MAP(VARCHAR, VARCHAR) FROM raw_authorities t
), counts AS (
    SELECT table_name, key AS column_name, value, count(*) AS n_rows
    FROM (SELECT table_name, unnest(map_entries(cells), recursive := true) FROM register_rows)
    WHERE value IS NOT NULL AND key NOT IN ('cig', 'codice_fiscale', 'denominazione', 'citta_codice')
    GROUP BY ALL
)
SELECT *, round_even(n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) * 100 * 100, 0) / 100 AS frequency_pct
FROM counts
