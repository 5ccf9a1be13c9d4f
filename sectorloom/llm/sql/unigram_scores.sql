-- DuckDB has no crc32; the caller registers it as a function of a text.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS c FROM tokens GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) FILTER (c > 0) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known, n AS train_tokens,
    sum(log10((c + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
