"""Structured Streaming jobs that incrementally update the warehouse tables.

Each job takes a streaming DataFrame from any source and returns the started query. Without an
``interval``, it processes the available data and stops; on restart it resumes from its checkpoint.

No job sets a watermark. Point-of-sale terminals retry for days and their clocks can run ahead,
so a watermark would drop valid sales or double-count retries.
"""
