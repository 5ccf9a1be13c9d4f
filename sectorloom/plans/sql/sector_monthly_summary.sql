WITH daily AS (
    SELECT *, log_index - lag(log_index) OVER (PARTITION BY sector ORDER BY trade_date) AS move
    FROM (SELECT *, CASE WHEN sector_index > 0 THEN ln(sector_index) END AS log_index
          FROM ${sector_index})
), monthly AS (
    SELECT sector, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
           min(sector_index) AS low_index, max(sector_index) AS high_index,
           arg_max(sector_index, trade_date) AS last_index, stddev_samp(move) AS volatility
    FROM daily
    GROUP BY ALL
)
SELECT this.* EXCLUDE (volatility),
       this.last_index / nullif(previous.last_index, 0) - 1 AS month_return, this.volatility
FROM monthly this
LEFT JOIN monthly previous
    ON previous.sector = this.sector AND previous.month_start + INTERVAL 1 MONTH = this.month_start
