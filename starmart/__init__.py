"""starmart: a retail star-schema warehouse on Spark, from daily CSV exports to tested marts and reports."""

__version__ = "0.1.0"
