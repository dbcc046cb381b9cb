"""Operational reports: load audits, feed monitoring, cost and overall health."""
