WITH chosen AS (
    SELECT index_id, model_kind, run_id, n_pairs, rmse, mae,
           if(model_kind = 'lstm', r2_clamped, r2) AS r2
    FROM model_runs JOIN ${forecast_metrics} USING (run_id)
    WHERE error_text IS NULL AND n_pairs > 0
    QUALIFY row_number() OVER (
        PARTITION BY index_id, model_kind ORDER BY started_at DESC, run_id DESC
    ) = 1
)
SELECT *, row_number() OVER (PARTITION BY index_id ORDER BY round(rmse, 4), model_kind)::INT
              AS model_rank
FROM chosen
