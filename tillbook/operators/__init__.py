"""DataFrame transformations.

An argument named ``fact`` holds cleaned order lines: the stored fact table, the result of
``cleaning.build_fact``, or just the required columns from ``cleaning.build_fact_columns``. An
argument named ``raw`` holds unprocessed source lines. String comparisons are exact, null keys form
their own group, and unrounded amounts keep their decimal type.
"""
