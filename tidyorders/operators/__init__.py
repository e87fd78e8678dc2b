"""DataFrame operators: staging, dedup, keys, dimensions, checks, profiles, reports."""
