"""Readers and writers: Parquet tables, CSV files, raw extract lines, the warehouse store."""
