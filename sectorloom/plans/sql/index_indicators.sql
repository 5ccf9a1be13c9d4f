-- All indicators of the index series.
WITH series AS ${index_series}
SELECT * RENAME (id AS index_id) FROM ${series_indicators}
