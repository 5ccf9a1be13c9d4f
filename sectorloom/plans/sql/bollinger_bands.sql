SELECT index_id, trade_date, ma20 - 2 * band_sd AS lower_band, ma20 AS middle_band,
       ma20 + 2 * band_sd AS upper_band,
       (p - lower_band) / nullif(upper_band - lower_band, 0) AS band_position
FROM ${index_windows}
