WITH cells AS MATERIALIZED (
    SELECT * FROM ${forest_input_cells} WHERE index_id IN (SELECT index_id FROM forest_nodes)
), inputs AS MATERIALIZED (
    SELECT index_id, trade_date, '' AS variant, feature, x FROM cells
    UNION ALL
    SELECT own.index_id, own.trade_date, donor.feature, own.feature,
           if(donor.feature = own.feature, donor.x, own.x)
    FROM cells own
    JOIN cells donor ON donor.index_id = own.index_id AND donor.i = (own.i + own.n // 2) % own.n
), errors AS MATERIALIZED (
    SELECT index_id, variant, avg((index_level - predicted) ** 2) AS mse
    FROM ${tree_votes}
    JOIN (SELECT DISTINCT index_id, trade_date, index_level FROM cells) USING (index_id, trade_date)
    GROUP BY ALL
)
SELECT index_id, moved.variant AS feature, base.mse AS base_mse, moved.mse AS permuted_mse,
       moved.mse / nullif(base.mse, 0) AS mse_ratio
FROM errors moved JOIN errors base USING (index_id)
WHERE moved.variant <> '' AND base.variant = ''
