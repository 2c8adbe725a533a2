"""Data quality checks on inputs and stored tables: keys, duplicates, late data, reconciliation."""
