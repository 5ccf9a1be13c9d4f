SELECT venue_id,
       if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001',
          try_cast(date_text AS DATE), NULL) AS date,
       CASE WHEN sum(if(isfinite(COLUMNS(* EXCLUDE (venue_id, date_text))), 0, 1))
                     OVER (PARTITION BY venue_id) > 366 THEN NULL
            WHEN isfinite(COLUMNS(* EXCLUDE (venue_id, date_text)))
                THEN COLUMNS(* EXCLUDE (venue_id, date_text))
            ELSE 0 END
FROM (SELECT DISTINCT * FROM wide_prices)
