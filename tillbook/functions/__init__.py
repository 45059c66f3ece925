"""Scalar and aggregate Spark SQL expression strings shared across jobs."""
