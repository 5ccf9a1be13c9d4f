-- One row per field of the headers and the accepted lines.
SELECT sheet_id, line_no, column_no::INT AS column_no, kind, trade_date, field,
       CASE WHEN column_no = 1 THEN 'date'
            ELSE regexp_replace(lower(raw_name), '[ \t\n\v\f\r]+', '_', 'g') END AS column_name,
       CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE) END AS number
FROM (
    SELECT sheet_id, line_no, kind, trade_date, unnest(fields) AS field, unnest(header) AS raw_name,
           generate_subscripts(fields, 1) AS column_no
    FROM ${sheet_fields}
    WHERE kind IN ('header', 'accepted')
)
