WITH early_quotes AS (
    SELECT * FROM price_quotes
    WHERE received_at < (SELECT date_trunc('month', max(trade_date)) FROM trading_days)
), at_cut AS (
    WITH price_quotes AS (SELECT * FROM early_quotes) SELECT * FROM ${sector_index}
)
SELECT sector, trade_date, at_cut.sector_index AS old_index, refreshed.sector_index AS new_index
FROM ${sector_index} refreshed LEFT JOIN at_cut USING (sector, trade_date)
