-- The rows that have all network inputs, numbered so that the first with ten before it is sample 1.
SELECT index_id, trade_date, returns, lag_1, lag_2, lag_5, p AS index_level,
       row_number() OVER (PARTITION BY index_id ORDER BY n) - 10 AS sample_no,
       count(*) OVER (PARTITION BY index_id) - 10 AS n_samples
FROM ${index_windows}
WHERE returns + lag_2 + lag_5 IS NOT NULL
