-- Every company on every trading day, with its nearest closes on both sides and the line between.
WITH days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i FROM trading_days
), grid AS (
    SELECT company, trade_date, i, price AS close,
           CASE WHEN price IS NOT NULL THEN {'i': i, 'day': trade_date, 'price': price} END AS point
    FROM (SELECT DISTINCT company FROM price_quotes WHERE company IS NOT NULL)
    JOIN days ON true
    LEFT JOIN ${closes} USING (company, trade_date)
), sides AS (
    SELECT *,
           last_value(point IGNORE NULLS) OVER (PARTITION BY company ORDER BY i) AS a,
           last_value(point IGNORE NULLS) OVER (PARTITION BY company ORDER BY i DESC) AS b
    FROM grid
)
SELECT company, trade_date, close, a, b,
       coalesce(close, a.price + (b.price - a.price) * (i - a.i) / (b.i - a.i)) AS on_line
FROM sides
