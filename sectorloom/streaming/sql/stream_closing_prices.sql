WITH versions AS (
    SELECT company, trade_date, count(DISTINCT quote_id) AS n_versions
    FROM price_quotes
    WHERE isfinite(price)
    GROUP BY ALL
)
SELECT company, trade_date, price, quote_id, n_versions
FROM ${closes} JOIN versions USING (company, trade_date)
