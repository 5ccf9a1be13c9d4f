"""Readers and writers for input tables, CSV folders and job output tables."""
