-- The feature table with the calendar as numbers, and without the features that restate the level.
SELECT * EXCLUDE (log_price, returns)
         REPLACE ((dayofweek(trade_date) + 1)::INT AS day_of_week, month(trade_date)::INT AS month)
FROM ${technical_indicators}
