WITH gains AS (
    SELECT index_id, feature, round(fsum(gain), 4) AS total_gain
    FROM forest_nodes
    WHERE feature IS NOT NULL AND isfinite(gain)
    GROUP BY ALL
), sizes AS (
    SELECT index_id, count(DISTINCT tree_no) AS n_trees FROM forest_nodes GROUP BY index_id
)
SELECT index_id,
       row_number() OVER (PARTITION BY index_id ORDER BY total_gain DESC, feature)::INT
           AS feature_rank,
       feature, total_gain, total_gain / n_trees AS importance
FROM gains JOIN sizes USING (index_id)
QUALIFY feature_rank <= 10
