"""Tenant-scoped reads over the marts: filters, panels, rankings and exports."""
