SELECT index_id, trade_date, ema5, ema10, ema20, ema50 FROM ${index_indicators}
