WITH cells AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM ${wide_csv_reload} WHERE trade_date IS NOT NULL)
    UNPIVOT INCLUDE NULLS (price FOR company IN (COLUMNS(* EXCLUDE (venue_id, trade_date))))
)
SELECT venue_id, sector, company, trade_date, price
FROM cells JOIN ${members} USING (company)
