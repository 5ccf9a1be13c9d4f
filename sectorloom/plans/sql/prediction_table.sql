SELECT * EXCLUDE (prior), actual - predicted AS residual FROM ${forecast_pairs}
