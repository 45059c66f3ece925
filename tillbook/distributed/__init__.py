"""Skew-resistant joins, ranking, graph operations and pair counts."""
