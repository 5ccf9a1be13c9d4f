WITH checked AS (
    SELECT quote_id, company, trade_date,
           CASE WHEN company IS NULL THEN 'no_company'
                WHEN trade_date IS NULL THEN 'no_date'
                WHEN trade_date NOT IN (SELECT * FROM trading_days) THEN 'off_calendar'
                WHEN price IS NULL THEN 'no_price'
                WHEN NOT isfinite(price) THEN 'not_finite'
                WHEN price <= 0 THEN 'not_positive' END AS problem
    FROM price_quotes
)
SELECT quote_id, company, trade_date, problem, problem <> 'not_positive' AS rejected,
       count(*) AS n_copies
FROM checked
WHERE problem IS NOT NULL
GROUP BY ALL
