WITH history AS (
    SELECT company, trade_date, arg_max(price, (sheet_id, line_no, column_no)) AS old_price
    FROM ${ingest_price_sheets}
    WHERE trade_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT company, trade_date, old_price, coalesce(feed.price, old_price) AS price,
       CASE WHEN old_price IS NULL THEN 'inserted'
            WHEN feed.price IS NULL THEN 'kept'
            WHEN feed.price = old_price THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM history FULL JOIN ${closes} feed USING (company, trade_date)
