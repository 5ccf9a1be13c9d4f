"""Structured Streaming jobs that incrementally update saved tables as input files arrive.

Each job processes the available input, updates its tables in ``output`` and returns the main table.
Rerunning with the same ``output`` resumes from the checkpoint; setting ``every`` keeps the job
running. Late rows are never dropped, so there are no watermarks, and state is stored on disk.
"""
