"""Structured Streaming versions of the ingest and the live reports.

Sources are folders that receive files as they arrive: Parquet batches of raw
sales (the fact's schema) or tab-separated box-office export files. Every
query keeps a checkpoint, so a stopped query restarts where it left off.
"""
