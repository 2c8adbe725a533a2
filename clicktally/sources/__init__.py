"""Readers and writers for validated inputs, catalog tables, text extracts and SQL databases."""
