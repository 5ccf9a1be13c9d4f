SELECT * FROM ${closes}
