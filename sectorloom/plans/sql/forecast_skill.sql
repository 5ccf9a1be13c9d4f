SELECT run_id, count(*) AS n_pairs, sqrt(avg((actual - predicted) ** 2)) AS model_rmse,
       sqrt(avg((actual - prior) ** 2)) AS naive_rmse,
       model_rmse / nullif(naive_rmse, 0) AS rmse_ratio,
       avg((sign(predicted - prior) = sign(actual - prior))::INT) AS hit_rate
FROM ${forecast_pairs}
WHERE prior IS NOT NULL
GROUP BY run_id
