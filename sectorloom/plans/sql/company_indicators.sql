WITH series AS (
    SELECT company AS id, trade_date, on_line AS p FROM ${company_days} WHERE on_line IS NOT NULL
)
SELECT * RENAME (id AS company, p AS price) FROM ${feature_rows}
