"""Data sources and sinks: landing files, exported datasets and lake tables."""
