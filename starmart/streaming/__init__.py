"""Structured Streaming jobs.

Invoices can arrive weeks late and must not be dropped, so these jobs use no watermarks. Without a watermark, Spark's
state store would have to retain every line indefinitely. State is kept in time-partitioned tables instead, so each
micro-batch reads only the partitions it affects.
"""
