"""Data quality checks for export files, the raw extract, pending loads and the star schema."""
