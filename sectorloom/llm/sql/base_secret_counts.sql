SELECT doc_id,
    len(list_filter(regexp_extract_all(whole,
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2),
        lambda found: length(found) >= 8)) AS n_assign,
    len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 16)) AS n_access,
    len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: length(found) >= 32)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
