"""Batch jobs that write tables: ingest, clean, build and load the star schema, publish, refresh."""
