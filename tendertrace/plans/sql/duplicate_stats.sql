SELECT table_name, count(*) AS rows_num, max(cardinality(cells))::BIGINT AS cols_num,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       round_even(duplicated_rows / rows_num * 100, 0) / 100 AS duplicated_rows_perc
FROM source_rows GROUP BY table_name
