"""Readers: Parquet tables, text files, message topics and generated input."""
