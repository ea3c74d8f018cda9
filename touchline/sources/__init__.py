"""Readers and writers for input tables, CSV, page directories and persistent tables."""
