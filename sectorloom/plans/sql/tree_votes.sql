-- The votes on inputs(index_id, trade_date, variant, feature, x) of the enclosing statement.
WITH RECURSIVE walk AS (
    SELECT index_id, trade_date, variant, tree_no, 1::HUGEINT AS node_no
    FROM (SELECT DISTINCT index_id, trade_date, variant FROM inputs)
    JOIN (SELECT DISTINCT index_id, tree_no FROM forest_nodes) USING (index_id)
    UNION ALL
    SELECT index_id, trade_date, variant, tree_no, 2 * walk.node_no + (x > threshold)::INT
    FROM walk
    JOIN forest_nodes USING (index_id, tree_no, node_no)
    JOIN inputs USING (index_id, trade_date, variant, feature)
    WHERE isfinite(threshold)
)
SELECT index_id, trade_date, variant, avg(leaf_value) AS predicted, count(leaf_value) AS n_votes
FROM walk
LEFT JOIN (SELECT * FROM forest_nodes WHERE feature IS NULL AND isfinite(leaf_value))
    USING (index_id, tree_no, node_no)
GROUP BY ALL
