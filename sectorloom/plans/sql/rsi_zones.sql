SELECT index_id, trade_date, rsi, rsi_zone FROM ${index_indicators}
