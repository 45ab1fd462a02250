"""Models that are fitted to the fleet's readings, saved, and used for scoring."""
