-- Per company and trading day, the finite quote that arrived last.
SELECT company, trade_date, price, quote_id, received_at
FROM price_quotes
WHERE company IS NOT NULL AND isfinite(price) AND trade_date IN (SELECT * FROM trading_days)
QUALIFY row_number() OVER (
    PARTITION BY company, trade_date ORDER BY received_at DESC, quote_id DESC
) = 1
