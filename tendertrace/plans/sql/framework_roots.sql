WITH RECURSIVE parents AS (
    SELECT cig, min(cig_accordo_quadro) AS parent_cig FROM raw_notices
    WHERE cig IS NOT NULL AND cig_accordo_quadro IS NOT NULL GROUP BY ALL
), walks(cig, reached, visited) AS (
    SELECT cig, parent_cig, [cig] FROM parents
    UNION ALL
    SELECT w.cig, p.parent_cig, list_append(visited, reached)
    FROM walks w JOIN parents p ON p.cig = reached WHERE NOT list_contains(visited, reached)
), roots AS (
    SELECT cig, reached AS root_cig, len(visited)::INT AS depth, EXISTS (FROM raw_notices n WHERE n.cig = reached) AS root_known
    FROM walks WHERE reached NOT IN (SELECT cig FROM parents)
)
SELECT *, root_cig IS NULL AS in_ring FROM parents LEFT JOIN roots USING (cig)
