SELECT * REPLACE (position::INT AS position), (SELECT count(*) FROM distinct_log) AS rows_num, 11::BIGINT AS cols_num
FROM numbered_log WHERE position <= 5
