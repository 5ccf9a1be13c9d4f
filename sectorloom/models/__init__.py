"""Spark jobs to train, score and explain forest and LSTM models across many time series."""
