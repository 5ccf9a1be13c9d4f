WITH periods AS (
    SELECT index_id, returns, unnest(['day_of_week', 'month']) AS calendar_field,
           unnest([day_of_week, month]) AS label,
           unnest([dayofweek(trade_date) + 1, month(trade_date)])::INT AS ordinal
    FROM ${index_windows}
    WHERE returns IS NOT NULL
)
SELECT index_id, calendar_field, label, ordinal, count(*) AS n_returns,
       avg(returns) AS mean_return, stddev_samp(returns) AS sd_return
FROM periods
GROUP BY ALL
