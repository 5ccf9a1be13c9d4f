WITH scaled AS (
    SELECT index_id, trade_date, sample_no,
           (COLUMNS('returns|lag_.|index_level') - avg(COLUMNS('returns|lag_.|index_level')) OVER w)
               / nullif(stddev_samp(COLUMNS('returns|lag_.|index_level')) OVER w, 0) AS "z_\0"
    FROM ${usable_rows}
    WINDOW w AS (PARTITION BY index_id)
)
SELECT target.index_id, target.trade_date, (x.sample_no - target.sample_no + 11)::INT AS step,
       x.z_returns, x.z_lag_1, x.z_lag_2, x.z_lag_5, target.z_index_level AS y
FROM scaled target
JOIN scaled x ON x.index_id = target.index_id AND target.sample_no - x.sample_no BETWEEN 1 AND 10
WHERE target.sample_no > 0 AND x.z_returns + x.z_lag_1 + x.z_lag_2 + x.z_lag_5 + y IS NOT NULL
