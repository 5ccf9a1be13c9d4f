SELECT index_id, trade_date, volatility5, volatility20, level_sd5, level_sd10 FROM ${index_windows}
