"""Readers and writers for text files, Parquet tables, model files and scratch storage."""
