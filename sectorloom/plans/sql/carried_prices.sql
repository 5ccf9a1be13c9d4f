SELECT company, trade_date, coalesce(a.price, b.price) AS price,
       coalesce(a.day, b.day) AS source_date,
       CASE WHEN close IS NOT NULL THEN 'observed'
            WHEN a IS NOT NULL THEN 'down'
            WHEN b IS NOT NULL THEN 'up'
            ELSE 'missing' END AS fill_kind
FROM ${company_days}
