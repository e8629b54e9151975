"""Readers and writers for text files, persisted tables and a page collection's Parquet tables."""
