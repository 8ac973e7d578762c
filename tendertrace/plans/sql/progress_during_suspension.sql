SELECT cig, issued_at, count(*) AS n_suspensions, min(since) AS suspended_since
FROM (SELECT DISTINCT cig, parsed AS issued_at FROM raw_progress JOIN valid_dates ON date_text = data_emissione_sal)
JOIN (SELECT DISTINCT cig, s.parsed AS since, r.parsed AS until FROM raw_suspensions
      JOIN valid_dates s ON s.date_text = data_sospensione JOIN valid_dates r ON r.date_text = data_ripresa) USING (cig)
WHERE since < issued_at AND issued_at < until GROUP BY ALL
