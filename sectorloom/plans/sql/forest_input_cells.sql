-- One row per feature row and feature, with the row's place in its series from 0.
SELECT *
FROM (
    SELECT * REPLACE (day_of_week::DOUBLE AS day_of_week, month::DOUBLE AS month),
           row_number() OVER (PARTITION BY index_id ORDER BY trade_date) - 1 AS i,
           count(*) OVER (PARTITION BY index_id) AS n
    FROM ${forest_inputs}
) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (index_id, trade_date, index_level, i, n))))
