SELECT table_name, count(DISTINCT cells) AS rows_num, max(cardinality(cells))::BIGINT AS cols_num FROM source_rows GROUP BY ALL
