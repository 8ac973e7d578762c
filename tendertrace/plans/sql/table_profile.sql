SELECT count(*) AS rows_num, 7::BIGINT AS cols_num, count(*) - count(DISTINCT t) AS duplicated_rows,
       round_even(duplicated_rows / greatest(rows_num, 1) * 100, 0) / 100 AS duplicated_rows_perc,
       count(*) - count(COLUMNS('(.*)')) AS "Missing_\1"
FROM raw_awards t
