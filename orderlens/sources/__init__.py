"""Readers and writers: raw inputs with explicit all-text schemas, Parquet and CSV sinks."""
