WITH moves AS (
    SELECT sector, trade_date, company,
           round(close - lag(close) OVER (PARTITION BY sector, company ORDER BY trade_date), 6)
               AS price_change,
           count(*) OVER (PARTITION BY sector, trade_date) AS n_members
    FROM ${company_days} JOIN ${members} USING (company)
    WHERE a IS NOT NULL OR b IS NOT NULL
)
SELECT sector, trade_date,
       row_number() OVER (
           PARTITION BY sector, trade_date ORDER BY abs(price_change) DESC, company
       )::INT AS mover_rank,
       company, price_change, price_change / n_members AS contribution
FROM moves
WHERE price_change <> 0
QUALIFY mover_rank <= 3
