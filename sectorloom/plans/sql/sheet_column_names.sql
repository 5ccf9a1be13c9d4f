SELECT sheet_id, column_no, field AS raw_name, column_name,
       count(*) OVER (PARTITION BY sheet_id, column_name) > 1 AS is_repeated
FROM ${sheet_cells}
WHERE kind = 'header'
