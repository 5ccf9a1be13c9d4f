SELECT venue_id, company, count(*) AS n_rows,
       count(*) - count(*) FILTER (isfinite(price)) AS n_missing,
       count(DISTINCT price) FILTER (isfinite(price)) + least(n_missing, 1) AS n_distinct,
       n_missing > 366 AS too_sparse
FROM (SELECT DISTINCT * FROM wide_prices)
UNPIVOT INCLUDE NULLS (price FOR company IN (COLUMNS(* EXCLUDE (venue_id, date_text))))
GROUP BY venue_id, company
