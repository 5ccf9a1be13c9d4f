WITH cuts AS (
    SELECT index_id, trade_date, index_level,
           quantile_cont(index_level, [0, 0.25, 0.5, 0.75]) OVER (PARTITION BY index_id) AS cuts
    FROM ${technical_indicators}
), binned AS (
    SELECT index_id, trade_date,
           greatest(1, list_unique(list_filter(cuts, lambda cut: cut < index_level)))::INT
               AS label_bin
    FROM cuts
)
SELECT *, row_number() OVER (w ORDER BY md5(concat_ws('|', 42, index_id, trade_date)))
          <= (4 * count(*) OVER w + 4) // 5 AS is_train
FROM binned
WINDOW w AS (PARTITION BY index_id, label_bin)
