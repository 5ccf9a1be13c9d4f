SELECT sector, count(DISTINCT company) AS n_mapped,
       count(DISTINCT company) FILTER (company IN (SELECT company FROM price_quotes)) AS n_present,
       n_present > 0 AS is_present
FROM sector_members
WHERE sector IS NOT NULL
GROUP BY sector
