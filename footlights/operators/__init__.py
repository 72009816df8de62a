"""Shared DataFrame operators: deduplication, ranking, lookup joins and connected components."""
