WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY trade_date)
              - row_number() OVER (PARTITION BY company, price ORDER BY trade_date) AS island
    FROM ${closes}
)
SELECT company, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_closes,
       price
FROM islands
GROUP BY company, price, island
HAVING n_closes >= 5
