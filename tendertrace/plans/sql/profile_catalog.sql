WITH sizes AS (
    SELECT table_name, count(*) AS rows_num, max(cardinality(cells))::BIGINT AS cols_num,
           count(*) - count(DISTINCT cells) AS duplicated_rows
    FROM profiled_rows GROUP BY ALL
)
SELECT table_name, key AS column_name, rows_num, cols_num, duplicated_rows,
       round_even(duplicated_rows / rows_num * 100, 0) / 100 AS duplicated_rows_perc,
       count(*) - count(value) AS missing
FROM (SELECT table_name, unnest(map_entries(cells), recursive := true) FROM profiled_rows) JOIN sizes USING (table_name)
GROUP BY ALL
