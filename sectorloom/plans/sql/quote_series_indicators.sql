WITH RECURSIVE numbered AS (
    SELECT quote_id, company, CASE WHEN isfinite(price) THEN price END AS p,
           row_number() OVER (PARTITION BY company ORDER BY trade_date, received_at, quote_id) AS i
    FROM (SELECT DISTINCT * FROM price_quotes WHERE company IS NOT NULL AND trade_date IS NOT NULL)
), sides AS (
    SELECT *,
           last_value(point IGNORE NULLS) OVER (PARTITION BY company ORDER BY i) AS a,
           last_value(point IGNORE NULLS) OVER (PARTITION BY company ORDER BY i DESC) AS b
    FROM (SELECT *, CASE WHEN p IS NOT NULL THEN {'i': i, 'p': p} END AS point FROM numbered)
), filled AS (
    SELECT quote_id, company, i,
           coalesce(p, a.p + (b.p - a.p) * (i - a.i) / (b.i - a.i), a.p, b.p) AS price
    FROM sides
), windowed AS MATERIALIZED (
    SELECT *, avg(price) OVER w AS mean_so_far,
           CASE WHEN i >= 20 THEN avg(price) OVER (w ROWS 19 PRECEDING) END AS ma20
    FROM filled
    WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY company ORDER BY i)
), means(company, i, ema12, ema26, ema50) AS (
    SELECT DISTINCT company, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM windowed
    UNION ALL
    SELECT w.company, w.i,
           CASE WHEN w.i = 12 THEN mean_so_far ELSE ema12 + (price - ema12) * 2 / 13 END,
           CASE WHEN w.i = 26 THEN mean_so_far ELSE ema26 + (price - ema26) * 2 / 27 END,
           CASE WHEN w.i = 50 THEN mean_so_far ELSE ema50 + (price - ema50) * 2 / 51 END
    FROM means m JOIN windowed w ON w.company = m.company AND w.i = m.i + 1
)
SELECT quote_id, company, price, ma20, ema50, 100 * (ema12 / nullif(ema26, 0) - 1) AS macd
FROM windowed JOIN means USING (company, i)
