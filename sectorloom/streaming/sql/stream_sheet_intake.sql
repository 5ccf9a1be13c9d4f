SELECT company, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_cells,
       count(*) - count(price) AS n_missing,
       min(trade_date) FILTER (price IS NOT NULL) AS first_date,
       max(trade_date) FILTER (price IS NOT NULL) AS last_date
FROM ${ingest_price_sheets}
GROUP BY company
