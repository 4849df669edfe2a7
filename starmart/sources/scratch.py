"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.sources.files import Folder, Workspace

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_workspace: ContextVar[Workspace | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir`` or on the SparkContext.

    It is optional only in local mode, which falls back to a temporary folder that is deleted at shutdown.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        Folder(spark, f"file:{tempfile.gettempdir()}").new_workspace().path
    )
    return sc.getCheckpointDir()


def new_target_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path in the shared folder for a job with no explicit target."""
    return f"{get_shared_folder(spark)}/starmart/{prefix}-{uuid4().hex[:12]}"


def new_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace for intermediate results in the shared folder."""
    return Folder(spark, f"{get_shared_folder(spark)}/starmart").new_workspace()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Provide a default workspace for data materialized inside the block, and delete it on exit."""
    with new_workspace(spark) as workspace:
        token = _active_workspace.set(workspace)
        try:
            yield
        finally:
            _active_workspace.reset(token)


def get_current_workspace(spark: SparkSession) -> Workspace:
    """Return the innermost ``scratch_scope`` workspace. If there is none, create one that lasts until shutdown."""
    return _active_workspace.get() or new_workspace(spark)


def materialize(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{(workspace or get_current_workspace(spark)).path}/{uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, workspace: Workspace | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect small aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize(observed_df, workspace), observation.get
