SELECT company, trade_date, price, lag(price) OVER w AS price_before,
       lead(price) OVER w AS price_after,
       CASE WHEN price >= 5 * price_before AND price >= 5 * price_after THEN 'up'
            WHEN 5 * price <= price_before AND 5 * price <= price_after THEN 'down' END AS direction
FROM ${closes}
WINDOW w AS (PARTITION BY company ORDER BY trade_date)
QUALIFY price_before > 0 AND price_after > 0 AND direction IS NOT NULL
