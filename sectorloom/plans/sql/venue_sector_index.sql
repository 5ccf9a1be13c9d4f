WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY venue_id, sector, company ORDER BY trade_date) AS i
    FROM ${sector_prices}
), sides AS (
    SELECT *, last_value(point IGNORE NULLS) OVER (w ORDER BY i) AS a,
           last_value(point IGNORE NULLS) OVER (w ORDER BY i DESC) AS b
    FROM (SELECT *, if(price IS NULL, NULL, {'i': i, 'p': price}) AS point FROM numbered)
    WINDOW w AS (PARTITION BY venue_id, sector, company)
)
SELECT venue_id, sector, trade_date,
       avg(coalesce(price, a.p + (b.p - a.p) * (i - a.i) / (b.i - a.i), a.p, b.p)) AS sector_index,
       count(coalesce(a, b)) AS n_members
FROM sides
GROUP BY venue_id, sector, trade_date
