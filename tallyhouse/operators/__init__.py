"""Reusable, table-agnostic DataFrame transformations.

Input may be heavily skewed on any key. Each operator either pre-aggregates a hot key before the
shuffle or splits it, and documents anything this requires of the caller.
"""
