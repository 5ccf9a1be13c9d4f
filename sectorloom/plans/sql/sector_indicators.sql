WITH series AS (SELECT sector AS id, trade_date, sector_index AS p FROM ${sector_index})
SELECT * RENAME (id AS sector, p AS sector_index) FROM ${feature_rows}
