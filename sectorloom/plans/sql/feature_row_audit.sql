SELECT index_id, count(*) AS n_rows, count(*) FILTER (n <= 49) AS n_warmup,
       count(*) FILTER (n > 49 AND p IS NULL) AS n_missing,
       count(*) FILTER (n > 49 AND p <= 0) AS n_nonpositive,
       count(*) FILTER (n > 49 AND p > 0 AND kept.index_level IS NULL) AS n_tainted,
       count(kept.index_level) AS n_kept
FROM ${index_windows} LEFT JOIN ${technical_indicators} kept USING (index_id, trade_date)
GROUP BY index_id
