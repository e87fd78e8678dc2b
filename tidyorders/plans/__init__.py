"""Whole jobs composed from operators; ``plans.jobs`` holds one per named query."""
