"""Reports on matches, squads and injuries."""
