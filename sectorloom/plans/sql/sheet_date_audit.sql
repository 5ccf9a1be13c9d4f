WITH lines AS MATERIALIZED (
    SELECT sheet_id, trade_date,
           lag(trade_date IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY line_no) AS date_before
    FROM ${sheet_fields}
    WHERE kind = 'accepted'
), totals AS (
    SELECT sheets.sheet_id, count(lines.sheet_id) AS n_lines,
           count(lines.sheet_id) - count(trade_date) AS n_bad,
           count(trade_date) - count(DISTINCT trade_date) AS n_repeated,
           count(*) FILTER (trade_date < date_before) AS n_backward,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM (SELECT sheet_id FROM sheet_lines WHERE line_no = 1) sheets
    LEFT JOIN lines ON lines.sheet_id = sheets.sheet_id
    GROUP BY sheets.sheet_id
), absent AS (
    SELECT sheet_id, trade_date
    FROM totals JOIN trading_days ON trade_date BETWEEN first_date AND last_date
    EXCEPT SELECT sheet_id, trade_date FROM lines
)
SELECT totals.*, count(absent.trade_date) AS n_absent
FROM totals LEFT JOIN absent USING (sheet_id)
GROUP BY ALL
