SELECT index_id, count(*) AS n_test, sqrt(avg((index_level - lag_1) ** 2)) AS rmse,
       avg(abs(index_level - lag_1)) AS mae,
       CASE WHEN min(index_level) < max(index_level) THEN 1 - rmse ** 2 / var_pop(index_level) END
           AS r2
FROM ${usable_rows}
WHERE sample_no > greatest(0, 4 * n_samples // 5)
GROUP BY index_id
