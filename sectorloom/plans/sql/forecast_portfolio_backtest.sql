WITH daily AS (
    SELECT model_kind, trade_date, count(*) AS n_candidates,
           count(*) FILTER (predicted > prior) AS n_held,
           coalesce(avg(actual / prior - 1) FILTER (predicted > prior), 0) AS portfolio_return,
           avg(actual / prior - 1) AS benchmark_return
    FROM ${forecast_pairs} SEMI JOIN ${model_comparison} USING (run_id)
    WHERE prior > 0 AND actual > 0
    GROUP BY ALL
), grown AS (
    SELECT *, product(1 + portfolio_return) OVER so_far AS portfolio_value,
           product(1 + benchmark_return) OVER so_far AS benchmark_value
    FROM daily
    WINDOW so_far AS (PARTITION BY model_kind ORDER BY trade_date)
)
SELECT *, 1 - portfolio_value / greatest(1, max(portfolio_value) OVER so_far) AS drawdown
FROM grown
WINDOW so_far AS (PARTITION BY model_kind ORDER BY trade_date)
