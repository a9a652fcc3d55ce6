"""Data sources and sinks: warehouse tables, export files and scratch storage."""
