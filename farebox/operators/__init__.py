"""Reusable table operators: latest-version dedup, merges, surrogate keys, checks, pivots."""
