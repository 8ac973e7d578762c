WITH judged AS (
    SELECT *, coalesce(cig IN (SELECT cig FROM raw_notices), false) AS known,
           cig NOT IN (SELECT cig FROM raw_notices WHERE cig IS NOT NULL) AS orphan,
           translate(trim(cig, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               IN (SELECT cig FROM raw_notices) AS fixable
    FROM (SELECT table_name, cig, count(*) AS copies FROM source_rows GROUP BY table_name, cig, cells)
)
SELECT table_name, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (cig IS NULL) AS missing_id_rows, count(*) FILTER (known) AS matched_rows,
       count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT cig) FILTER (orphan) AS orphan_ids,
       count(*) FILTER (orphan AND fixable) AS fixable_rows
FROM judged GROUP BY ALL
