"""Lazy query plans that build the daily table and its components from the input tables."""
