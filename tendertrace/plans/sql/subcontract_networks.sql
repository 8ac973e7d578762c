WITH RECURSIVE links(firm, partner) AS (
    SELECT cf_subappaltante, codice_fiscale FROM raw_subcontracts WHERE cf_subappaltante != codice_fiscale
    UNION SELECT codice_fiscale, cf_subappaltante FROM raw_subcontracts WHERE cf_subappaltante != codice_fiscale
), reach(origin, firm) AS (
    SELECT firm, firm FROM links
    UNION SELECT origin, partner FROM reach JOIN links USING (firm) WHERE partner > origin
)
SELECT firm, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, n_partners
FROM (SELECT firm, min(origin) AS network_id FROM reach GROUP BY ALL)
JOIN (SELECT firm, count(*) AS n_partners FROM links GROUP BY ALL) USING (firm)
