WITH prices AS (
    SELECT company, trade_date, arg_max(price, (sheet_id, line_no, column_no)) AS price
    FROM ${clean_price_sheets}
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT sector AS id, trade_date, avg(price) AS p
    FROM prices JOIN ${members} USING (company)
    GROUP BY ALL
)
SELECT * RENAME (id AS sector, p AS sector_index) FROM ${feature_rows}
