-- The window indicators plus the recursive ones, row by row. A mean restarts from its plain one.
WITH RECURSIVE windowed AS MATERIALIZED ${series_windows},
means(id, n, ema5, ema10, ema12, ema20, ema26, ema50, gain, loss) AS (
    SELECT id, n, ma5, ma10, ma12, ma20, ma26, ma50, up14, down14 FROM windowed WHERE n = 1
    UNION ALL
    SELECT w.id, w.n,
           coalesce(ema5 + (p - ema5) * 2 / 6, ma5),
           coalesce(ema10 + (p - ema10) * 2 / 11, ma10),
           coalesce(ema12 + (p - ema12) * 2 / 13, ma12),
           coalesce(ema20 + (p - ema20) * 2 / 21, ma20),
           coalesce(ema26 + (p - ema26) * 2 / 27, ma26),
           coalesce(ema50 + (p - ema50) * 2 / 51, ma50),
           coalesce(gain + ((abs(change) + change) / 2 - gain) / 14, up14),
           coalesce(loss + ((abs(change) - change) / 2 - loss) / 14, down14)
    FROM means m JOIN windowed w ON w.id = m.id AND w.n = m.n + 1
), macd_line AS MATERIALIZED (
    SELECT *, if(count(macd) OVER w = 9, avg(macd) OVER w, NULL) AS macd_mean
    FROM (SELECT *, 100 * (ema12 / nullif(ema26, 0) - 1) AS macd FROM means)
    WINDOW w AS (PARTITION BY id ORDER BY n ROWS 8 PRECEDING)
), signal_line(id, n, macd_signal) AS (
    SELECT id, n, macd_mean FROM macd_line WHERE n = 1
    UNION ALL
    SELECT l.id, l.n, coalesce(macd_signal + (macd - macd_signal) * 2 / 10, macd_mean)
    FROM signal_line s JOIN macd_line l ON l.id = s.id AND l.n = s.n + 1
)
SELECT *, 100 * gain / nullif(gain + loss, 0) AS rsi,
       CASE WHEN rsi > 70 THEN 'overbought'
            WHEN rsi < 30 THEN 'oversold'
            WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_zone
FROM windowed JOIN macd_line USING (id, n) JOIN signal_line USING (id, n)
