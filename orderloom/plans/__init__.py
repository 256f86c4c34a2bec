"""Batch jobs that write tables: refresh, ingest, append, merge and materialized reports."""
