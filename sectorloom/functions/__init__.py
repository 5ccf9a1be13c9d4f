"""Scalar, window and aggregate column expressions based on Spark's built-in functions."""
