WITH inputs AS MATERIALIZED (SELECT *, '' AS variant FROM ${forest_input_cells})
SELECT index_id, trade_date, index_level AS actual, predicted, n_votes
FROM ${tree_votes}
JOIN (SELECT DISTINCT index_id, trade_date, index_level FROM inputs) USING (index_id, trade_date)
