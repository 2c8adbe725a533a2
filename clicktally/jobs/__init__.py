"""Jobs that create, refresh, repair and export the stored tables. All are safe to rerun."""
