"""Data quality checks and reconciliations. Each check returns the rows that violate its rule."""
