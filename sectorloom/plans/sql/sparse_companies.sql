SELECT company, count(close) AS n_observed, count(*) - count(close) AS n_missing,
       count(*) - count(close) > 366 AS is_dropped
FROM ${company_days}
GROUP BY company
