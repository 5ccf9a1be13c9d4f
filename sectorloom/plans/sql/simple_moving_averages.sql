SELECT index_id, trade_date, ma5, ma10, ma20, ma50 FROM ${index_windows}
