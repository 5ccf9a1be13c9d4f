SELECT id AS index_id, row_number() OVER (w ORDER BY trade_date)::INT AS row_no, trade_date,
       p AS index_level, count(*) OVER w AS n_rows, max(trade_date) OVER w AS last_date
FROM ${index_series}
WINDOW w AS (PARTITION BY id)
QUALIFY row_no <= 6
