SELECT sheet_id, line_no, 0 AS column_no, kind AS problem, line_text AS found_text
FROM ${sheet_fields}
WHERE kind IN ('open_quote', 'field_count')
UNION ALL
SELECT sheet_id, line_no, column_no,
       CASE WHEN column_no > 1
                THEN if(number IS NULL AND field NOT IN ('', 'NA'), 'bad_number', NULL)
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN line_no > min(line_no) OVER (PARTITION BY sheet_id, trade_date)
                THEN 'repeated_date'
       END AS problem,
       field
FROM ${sheet_cells}
WHERE kind = 'accepted'
QUALIFY problem IS NOT NULL
