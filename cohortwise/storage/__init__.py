"""Storage layer for scratch data, persisted tables and individually named files."""
