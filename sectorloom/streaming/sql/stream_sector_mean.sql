SELECT sector, trade_date, avg(price) AS mean_price, count(*) AS n_observed
FROM ${closes} JOIN ${members} USING (company)
GROUP BY sector, trade_date
