SELECT cell.* REPLACE (coalesce(cell.price, 0) AS price), cell.price IS NULL AS was_missing
FROM ${ingest_price_sheets} cell
QUALIFY count(*) FILTER (cell.price IS NULL) OVER (PARTITION BY sheet_id, column_no) <= 366
