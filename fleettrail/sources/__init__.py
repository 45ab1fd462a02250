"""Data sources for readings: roster, vehicle service, snapshots, topic and archive."""
