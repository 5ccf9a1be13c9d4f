"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that save tables also take ``output``, the table store directory. If it is omitted, they write
to a new directory under ``spark.checkpoint.dir``. Jobs that can be expressed in plain SQL have an
equivalent query of the same name in ``sql/``, and the tests compare the two results.
"""
