SELECT index_id, trade_date, lag_1, lag_2, lag(p, 3) OVER w AS lag_3, lag(p, 4) OVER w AS lag_4,
       lag_5, lag(returns, 1) OVER w AS returns_lag_1, lag(returns, 2) OVER w AS returns_lag_2,
       lag(returns, 3) OVER w AS returns_lag_3, lag(returns, 4) OVER w AS returns_lag_4,
       lag(returns, 5) OVER w AS returns_lag_5
FROM ${index_windows}
WINDOW w AS (PARTITION BY index_id ORDER BY n)
