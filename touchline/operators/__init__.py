"""Generic DataFrame transformations with no football-specific logic."""
