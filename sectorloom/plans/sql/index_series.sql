-- The index levels in the shape that the statements on "series" expect.
SELECT DISTINCT index_id AS id, trade_date,
       CASE WHEN isfinite(index_level) THEN index_level END AS p
FROM index_levels
