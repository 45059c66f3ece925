"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame with an integer ``doc_id`` and a ``text`` column. See ``documents`` for
their shared edge-case handling. ``jobs`` applies each operator to a directory of tables.
"""
