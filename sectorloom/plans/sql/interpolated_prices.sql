SELECT company, trade_date, on_line AS price, close IS NULL AND on_line IS NOT NULL AS is_filled
FROM ${company_days}
