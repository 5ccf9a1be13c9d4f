SELECT run_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_pairs,
       sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae
FROM ${prediction_table}
GROUP BY ALL
