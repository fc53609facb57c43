"""Reports on occupancy, lot counters, weather, locations and feed health."""
