"""Skew-safe DataFrame transformations shared across jobs."""
