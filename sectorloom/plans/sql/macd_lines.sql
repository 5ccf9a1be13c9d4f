SELECT index_id, trade_date, macd, macd_signal, macd - macd_signal AS macd_gap
FROM ${index_indicators}
