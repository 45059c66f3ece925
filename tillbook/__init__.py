"""A retail sales warehouse and its reports, built on PySpark.

``sources`` reads and writes files, ``operators`` transforms DataFrames into reports, ``warehouse``
loads and maintains the stored tables, ``streaming`` updates them incrementally, ``models`` trains
models on them, and ``plans`` combines these into jobs over a directory of source tables.
``functions`` provides shared column expressions and ``distributed`` skew-resistant operations.
"""

__version__ = "0.1.0"
