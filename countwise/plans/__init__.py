"""Batch jobs that read input paths, run operators and write the results."""
