"""Generic DataFrame operators that take column names and contain no sales-specific logic."""
