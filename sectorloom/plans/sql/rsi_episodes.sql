WITH islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY index_id, rsi_zone ORDER BY n) AS island,
           max(n) OVER (PARTITION BY index_id) AS last_n
    FROM ${index_indicators}
)
SELECT index_id, min(trade_date) AS first_date, max(trade_date) AS last_date, rsi_zone,
       count(*) AS n_rows, if(rsi_zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi,
       bool_or(n = last_n) AS is_open
FROM islands
WHERE rsi_zone <> 'neutral'
GROUP BY index_id, rsi_zone, island
