"""Warehouse models, the daily and monthly jobs, and per-run reports."""
