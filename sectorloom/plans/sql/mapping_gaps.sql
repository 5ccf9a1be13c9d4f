WITH counted AS (
    SELECT company, count(DISTINCT sector) AS n_sectors, count(DISTINCT quote_id) AS n_quotes
    FROM (SELECT * FROM ${members} UNION ALL BY NAME SELECT company, quote_id FROM price_quotes)
    WHERE company IS NOT NULL
    GROUP BY company
)
SELECT company,
       CASE WHEN n_sectors = 0 THEN 'unmapped'
            WHEN n_quotes = 0 THEN 'unquoted'
            WHEN n_sectors > 1 THEN 'several_sectors' END AS problem,
       n_sectors, n_quotes
FROM counted
WHERE problem IS NOT NULL
