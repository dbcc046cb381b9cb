"""Analyses on top of the marts: disclosure control, reweighting, peer groups and forecasts."""
