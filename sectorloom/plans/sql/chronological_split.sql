SELECT index_id, trade_date, sample_no, sample_no <= 4 * n_samples // 5 AS is_train
FROM ${usable_rows}
WHERE sample_no > 0
