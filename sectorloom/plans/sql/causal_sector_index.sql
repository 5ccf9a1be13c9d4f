WITH usable AS (
    SELECT company, trade_date AS quoted_for, price,
           greatest(trade_date, received_at::DATE) AS known_on,
           row_number() OVER (PARTITION BY company ORDER BY trade_date, received_at, quote_id) AS n
    FROM price_quotes
    WHERE isfinite(price) AND trade_date IN (SELECT * FROM trading_days)
), standing AS (
    SELECT company, trade_date, arg_max(price, n) AS price, max(quoted_for) AS quoted_for
    FROM usable JOIN trading_days ON known_on <= trade_date
    GROUP BY company, trade_date
)
SELECT sector, trade_date, avg(price) AS sector_index, count(*) AS n_members,
       count(*) FILTER (quoted_for < trade_date) AS n_stale
FROM standing JOIN ${members} USING (company)
GROUP BY sector, trade_date
