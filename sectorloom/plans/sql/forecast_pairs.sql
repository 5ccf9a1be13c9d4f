-- Every logged forecast in index points, with the level of its day and of the row before.
SELECT run_id, trade_date, index_id, model_kind, p AS actual,
       coalesce(raw_forecast * target_sd + target_mean, raw_forecast) AS predicted, lag_1 AS prior
FROM (SELECT DISTINCT * FROM run_forecasts)
JOIN model_runs USING (run_id)
JOIN ${index_windows} USING (index_id, trade_date)
WHERE actual IS NOT NULL AND isfinite(predicted)
