SELECT company, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       CASE WHEN a IS NULL AND b IS NULL THEN 'all'
            WHEN a IS NULL THEN 'leading'
            WHEN b IS NULL THEN 'trailing'
            ELSE 'interior' END AS gap_kind
FROM ${company_days}
WHERE close IS NULL
GROUP BY company, a, b
