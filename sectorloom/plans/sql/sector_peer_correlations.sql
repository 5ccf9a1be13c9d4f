WITH moves AS (
    SELECT sector, trade_date,
           log_index - lag(log_index) OVER (PARTITION BY sector ORDER BY trade_date) AS move
    FROM (SELECT *, CASE WHEN sector_index > 0 THEN ln(sector_index) END AS log_index
          FROM ${sector_index})
    QUALIFY move IS NOT NULL
), pairs AS (
    SELECT own.sector, peer.sector AS peer_sector, count(*) AS n_days,
           corr(own.move, peer.move) AS correlation
    FROM moves own JOIN moves peer ON own.trade_date = peer.trade_date AND own.sector <> peer.sector
    GROUP BY ALL
    HAVING stddev_samp(own.move) > 1e-9 AND stddev_samp(peer.move) > 1e-9
)
SELECT sector,
       row_number() OVER (PARTITION BY sector ORDER BY round(correlation, 6) DESC, peer_sector)::INT
           AS peer_rank,
       peer_sector, n_days, correlation
FROM pairs
QUALIFY peer_rank <= 5
