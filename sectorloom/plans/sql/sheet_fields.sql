-- Every line of a sheet that has a header, with its own fields and those of the header.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda field: trim(
            replace(regexp_replace(field, '"((?:[^"]|"")*)"?', '\1', 'g'), '""', '"'), E' \t'
        )
    ) AS fields
    FROM sheet_lines
)
SELECT line.*, header.fields AS header,
       CASE WHEN line.line_no = 1 THEN 'header'
            WHEN trim(line.line_text, E' \t') = '' THEN 'blank'
            WHEN len(string_split(line.line_text, '"')) % 2 = 0 THEN 'open_quote'
            WHEN len(line.fields) <> len(header.fields) THEN 'field_count'
            ELSE 'accepted' END AS kind,
       CASE WHEN regexp_full_match(line.fields[1], '\d{1,2}/\d{1,2}/\d{4}')
             AND line.fields[1] NOT LIKE '%/0000'
            THEN try_strptime(line.fields[1], '%d/%m/%Y')::DATE END AS trade_date
FROM split line JOIN split header ON header.sheet_id = line.sheet_id AND header.line_no = 1
