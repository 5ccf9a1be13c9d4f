SELECT run_id, count(actual) AS n_pairs, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(residual)) AS mae,
       CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2,
       if(r2 < 0, 0, r2) AS r2_clamped
FROM model_runs LEFT JOIN ${prediction_table} USING (run_id)
GROUP BY run_id
