SELECT index_id, trade_date, if(macd_gap > 0, 'up', 'down') AS direction, macd, macd_signal
FROM ${macd_lines}
WHERE macd_gap IS NULL OR abs(macd_gap) > 1e-9
QUALIFY sign(macd_gap) <> sign(lag(macd_gap) OVER (PARTITION BY index_id ORDER BY trade_date))
