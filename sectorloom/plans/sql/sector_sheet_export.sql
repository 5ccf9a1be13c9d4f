SELECT sector, trade_date, count(*)::INT AS n_columns, list(close ORDER BY company) AS prices
FROM ${company_days} JOIN ${members} USING (company)
WHERE a IS NOT NULL OR b IS NOT NULL
GROUP BY sector, trade_date
