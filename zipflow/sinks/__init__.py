"""Sinks: keyed Parquet views and per-period text files."""
