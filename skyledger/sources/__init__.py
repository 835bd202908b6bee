"""Data sources and sinks: remote archives, year directories and tables."""
