-- The complete feature rows of a table "series".
SELECT *
FROM (
    SELECT id, trade_date, p, log_price, returns, log_returns, ma5, ema5, ma10, ema10, ma20, ema20,
           ma50, ema50, macd, macd_signal, volatility5, volatility20, lag_1, log_return_lag_1,
           lag_2, log_return_lag_2, lag_5, log_return_lag_5, day_of_week, month
    FROM ${series_indicators}
)
WHERE COLUMNS(*) IS NOT NULL
