"""Readers for folder listings, text and Parquet files, ledgers and snapshot tables."""
