SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, trade_date)::INT
           AS miss_rank,
       trade_date, actual, predicted, abs_error, actual - prior AS level_change
FROM (SELECT *, round(abs(actual - predicted), 8) AS abs_error FROM ${forecast_pairs})
QUALIFY miss_rank <= 5
