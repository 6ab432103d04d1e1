"""Skew-safe DataFrame transformations shared by the jobs."""
