WITH latest AS (
    SELECT *, count(*) OVER w AS n_runs, count(error_text) OVER w AS n_failed
    FROM model_runs
    WINDOW w AS (PARTITION BY index_id, model_kind)
    QUALIFY row_number() OVER (w ORDER BY started_at DESC, run_id DESC) = 1
), expected AS (
    SELECT DISTINCT index_id, unnest(['forest', 'lstm']) AS model_kind FROM index_levels
)
SELECT index_id, model_kind, index_id IN (SELECT index_id FROM index_levels) AS has_levels,
       coalesce(n_runs, 0) AS n_runs, coalesce(n_failed, 0) AS n_failed, run_id,
       CASE WHEN run_id IS NULL THEN 'never_run'
            WHEN error_text IS NULL THEN 'ok'
            ELSE 'error' END AS status,
       string_split(error_text, chr(10))[1] AS error_line
FROM expected FULL JOIN latest USING (index_id, model_kind)
