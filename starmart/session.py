"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression takes longer than running many of the smaller jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch runs the same query plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "3000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value from ``spark-submit`` or the Spark config."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
