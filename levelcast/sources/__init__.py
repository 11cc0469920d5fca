"""Readers and writers: Parquet tables, stored bundles, uploaded CSV lines."""
