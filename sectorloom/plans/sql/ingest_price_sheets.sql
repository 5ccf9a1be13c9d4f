SELECT sheet_id, line_no, column_no, column_name AS company, trade_date, number AS price
FROM ${sheet_cells}
WHERE kind = 'accepted' AND column_no > 1
