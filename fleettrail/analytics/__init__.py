"""Reports on data quality, trips, tracks and the street network."""
