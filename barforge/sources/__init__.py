"""Readers and writers: the project's Parquet tables, CSV layers and reports."""
