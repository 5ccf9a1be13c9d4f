SELECT * RENAME (z_index_level AS z_level)
FROM (
    SELECT index_id, trade_date, is_train,
           (COLUMNS('returns|lag_.|index_level')
               - avg(COLUMNS('returns|lag_.|index_level')) FILTER (is_train) OVER w)
           / nullif(stddev_samp(COLUMNS('returns|lag_.|index_level')) FILTER (is_train) OVER w, 0)
               AS "z_\0"
    FROM (SELECT *, sample_no <= 4 * n_samples // 5 AS is_train FROM ${usable_rows})
    WHERE n_samples >= 2
    WINDOW w AS (PARTITION BY index_id)
)
