WITH counted AS (
    SELECT sheet_id, column_no, column_name, count(*) - 1 AS n_rows,
           count(*) FILTER (kind = 'accepted' AND field IN ('', 'NA')) AS n_missing,
           count(number) FILTER (kind = 'accepted') AS n_numeric,
           count(DISTINCT number) FILTER (kind = 'accepted') AS n_numbers,
           count(DISTINCT field) FILTER (kind = 'accepted' AND field NOT IN ('', 'NA')) AS n_texts
    FROM ${sheet_cells}
    GROUP BY ALL
)
SELECT sheet_id, column_no, column_name,
       CASE WHEN n_missing = n_rows THEN 'logical'
            WHEN n_missing + n_numeric = n_rows THEN 'numeric'
            ELSE 'character' END AS data_type,
       n_rows, n_missing,
       if(data_type = 'numeric', n_numbers, n_texts) + least(n_missing, 1) AS n_distinct
FROM counted
