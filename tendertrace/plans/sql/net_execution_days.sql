WITH contracts AS (
    FROM (SELECT cig, min(parsed)::DATE AS start_day
          FROM raw_starts JOIN valid_dates ON date_text = data_stipula_contratto GROUP BY ALL)
    JOIN (SELECT cig, max(parsed)::DATE AS end_day
          FROM raw_ends JOIN valid_dates ON date_text = data_effettiva_ultimazione GROUP BY ALL) USING (cig)
    WHERE start_day <= end_day
), covered AS (
    SELECT cig, unnest(range(greatest(s.parsed::DATE, start_day), least(r.parsed::DATE, end_day), INTERVAL 1 DAY)) AS covered_day
    FROM contracts JOIN raw_suspensions USING (cig)
    JOIN valid_dates s ON s.date_text = data_sospensione LEFT JOIN valid_dates r ON r.date_text = data_ripresa
)
SELECT cig, start_day, end_day, (end_day - start_day)::INT AS gross_days,
       count(DISTINCT covered_day)::INT AS suspended_days, gross_days - suspended_days AS net_days
FROM contracts LEFT JOIN covered USING (cig) GROUP BY cig, start_day, end_day
