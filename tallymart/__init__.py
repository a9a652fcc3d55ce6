"""Retail sales warehousing on PySpark: clean, model, audit and report."""

__version__ = "0.1.0"
