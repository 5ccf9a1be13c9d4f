SELECT sector, trade_date, count(*) - count(close) AS n_missing, avg(close) AS observed_mean,
       avg(coalesce(close, 0)) AS zero_filled_mean,
       avg(coalesce(on_line, a.price, b.price)) AS interpolated_mean
FROM ${company_days} JOIN ${members} USING (company)
WHERE a IS NOT NULL OR b IS NOT NULL
GROUP BY sector, trade_date
