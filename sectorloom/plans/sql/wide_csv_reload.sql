SELECT venue_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS trade_date,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (venue_id, date_text)))
            THEN COLUMNS(* EXCLUDE (venue_id, date_text)) END AS "\0"
FROM wide_prices
