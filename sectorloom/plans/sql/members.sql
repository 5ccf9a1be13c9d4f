-- The complete pairs of the mapping, each once.
SELECT DISTINCT company, sector
FROM sector_members
WHERE company IS NOT NULL AND sector IS NOT NULL
