"""Models trained on the fact table, using only order lines before a given cutoff."""
