WITH labels AS (
    SELECT id AS index_id, trade_date,
           lead(trade_date) OVER w AS label_date, lead(p) OVER w AS label
    FROM ${index_series}
    WINDOW w AS (PARTITION BY id ORDER BY trade_date)
)
SELECT * EXCLUDE (index_level)
FROM labels JOIN ${forest_inputs} USING (index_id, trade_date)
WHERE label IS NOT NULL
