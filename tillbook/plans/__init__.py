"""Built-in jobs. Each takes a SparkSession and a directory of source tables.

A job returns a DataFrame with amounts as doubles. Jobs that write tables, models or exports accept
a warehouse ``location`` and default to a temporary directory.
Jobs with exact results have an independent reference query in ``sql/<job>.sql``, which the tests
run on DuckDB.
"""
