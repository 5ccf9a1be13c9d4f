WITH series AS ${index_series}
SELECT * RENAME (id AS index_id, p AS index_level) FROM ${feature_rows}
