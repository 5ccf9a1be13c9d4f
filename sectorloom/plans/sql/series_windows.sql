-- The window indicators of a table series(id, trade_date, p) that the enclosing statement defines.
WITH steps AS (
    SELECT *, row_number() OVER w AS n, p - lag(p) OVER w AS change,
           p / nullif(lag(p) OVER w, 0) - 1 AS returns,
           log_price - lag(log_price) OVER w AS log_returns
    FROM (SELECT *, CASE WHEN p > 0 THEN ln(p) END AS log_price FROM series)
    WINDOW w AS (PARTITION BY id ORDER BY trade_date)
), runs AS (
    SELECT *, n - coalesce(max(n) FILTER (p IS NULL) OVER w, 0) AS levels_in_a_row,
           n - max(n) FILTER (log_returns IS NULL) OVER w AS returns_in_a_row
    FROM steps
    WINDOW w AS (PARTITION BY id ORDER BY n)
)
SELECT *,
       if(levels_in_a_row >= 5, avg(p) OVER (w ROWS 4 PRECEDING), NULL) AS ma5,
       if(levels_in_a_row >= 10, avg(p) OVER (w ROWS 9 PRECEDING), NULL) AS ma10,
       if(levels_in_a_row >= 12, avg(p) OVER (w ROWS 11 PRECEDING), NULL) AS ma12,
       if(levels_in_a_row >= 20, avg(p) OVER (w ROWS 19 PRECEDING), NULL) AS ma20,
       if(levels_in_a_row >= 26, avg(p) OVER (w ROWS 25 PRECEDING), NULL) AS ma26,
       if(levels_in_a_row >= 50, avg(p) OVER (w ROWS 49 PRECEDING), NULL) AS ma50,
       if(levels_in_a_row >= 15, avg(greatest(change, 0)) OVER (w ROWS 13 PRECEDING), NULL) AS up14,
       if(levels_in_a_row >= 15, avg(-least(change, 0)) OVER (w ROWS 13 PRECEDING), NULL) AS down14,
       if(levels_in_a_row >= 5, stddev_samp(p) OVER (w ROWS 4 PRECEDING), NULL) AS level_sd5,
       if(levels_in_a_row >= 10, stddev_samp(p) OVER (w ROWS 9 PRECEDING), NULL) AS level_sd10,
       if(levels_in_a_row >= 20, stddev_pop(p) OVER (w ROWS 19 PRECEDING), NULL) AS band_sd,
       if(returns_in_a_row >= 5, stddev_samp(log_returns) OVER (w ROWS 4 PRECEDING), NULL)
           AS volatility5,
       if(returns_in_a_row >= 20, stddev_samp(log_returns) OVER (w ROWS 19 PRECEDING), NULL)
           AS volatility20,
       lag(p, 1) OVER w AS lag_1, lag(log_returns, 1) OVER w AS log_return_lag_1,
       lag(p, 2) OVER w AS lag_2, lag(log_returns, 2) OVER w AS log_return_lag_2,
       lag(p, 5) OVER w AS lag_5, lag(log_returns, 5) OVER w AS log_return_lag_5,
       strftime(trade_date, '%a') AS day_of_week, strftime(trade_date, '%b') AS month
FROM runs
WINDOW w AS (PARTITION BY id ORDER BY n)
