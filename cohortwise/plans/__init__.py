"""Multi-step jobs that write tables or files."""
