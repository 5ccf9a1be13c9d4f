SELECT index_id, column_name, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS sd_value
FROM ${usable_rows} UNPIVOT (x FOR column_name IN (returns, lag_1, lag_2, lag_5, index_level))
GROUP BY index_id, column_name
