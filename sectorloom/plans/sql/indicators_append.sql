SELECT * FROM ${technical_indicators}
