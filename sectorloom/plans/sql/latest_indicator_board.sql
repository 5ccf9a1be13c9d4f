SELECT index_id, trade_date, p AS index_level, returns, ma20, ma50, ema20, macd, macd_signal,
       volatility20, rsi, rsi_zone,
       ((SELECT max(trade_date) FROM index_levels) - trade_date)::INT AS days_behind
FROM ${index_indicators}
WHERE p IS NOT NULL
QUALIFY n = max(n) OVER (PARTITION BY index_id)
