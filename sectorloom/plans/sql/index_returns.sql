SELECT index_id, trade_date, log_price, returns, log_returns,
       if(n = 1, 0, returns) AS returns_zero_first
FROM ${index_windows}
