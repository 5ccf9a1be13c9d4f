SELECT index_id, trade_date, returns, ma20, ema20, macd, macd_signal, volatility20
FROM ${index_indicators}
