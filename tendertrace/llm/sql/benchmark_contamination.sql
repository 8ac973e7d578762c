WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
