WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY cig) AS n_links
    FROM (SELECT DISTINCT cig, cf_subappaltante AS firm, codice_fiscale AS taker FROM raw_subcontracts)
    WHERE cig IS NOT NULL AND firm IS NOT NULL AND taker IS NOT NULL
), walks(cig, firm, hops) AS (
    SELECT cig, codice_fiscale, 0 FROM raw_awards
    UNION SELECT cig, taker, hops + 1 FROM walks JOIN links USING (cig, firm) WHERE hops < n_links
)
SELECT cig, firm, min(hops) AS tier
FROM (SELECT cig, firm FROM links UNION SELECT cig, taker FROM links) LEFT JOIN walks USING (cig, firm) GROUP BY ALL
