"""Publish the current warehouse snapshot as plain Parquet folders and catalog tables that any client can read.

Inside the warehouse, only table metadata distinguishes current folders from superseded ones. A published table is a
folder that contains each current row exactly once, at a path that is stable across builds::

    <target>/fact_order_lines/invoice_month=2020-11-01/*.parquet
    <target>/dim_customers/*.parquet
"""

from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from starmart.operators.star import FACT, MARTS, STAGING
from starmart.parallel import run_in_parallel
from starmart.plans.warehouse import Warehouse
from starmart.sources.files import Folder
from starmart.sources.tables import MONTH, partition_by_period, write_parquet

PUBLISHED_TABLES = (STAGING, *MARTS)
MONTH_COLUMN = "invoice_month"

# Previous versions are archived here, outside the paths clients read. Deleting them is left to a retention job.
RETIRED_FOLDER = "_retired"

_VERSION_FILE = "_edition.json"

# All sessions in a Spark application share one catalog.
_catalog_lock = Lock()


def publish(
    warehouse: Warehouse, target: str, database: str | None = None
) -> dict[str, str]:
    """Publish the staging table and the marts under ``target`` and return each table's path.

    The tables are also registered as external tables in ``database`` (default: the current database). Changed tables
    are all fully written before any is swapped in, using two renames each. Unchanged tables are not rewritten.
    If publishing is interrupted, run it again.
    """
    spark = warehouse.spark
    root = Folder(spark, target)
    versions = {name: warehouse.table(name).folders() for name in PUBLISHED_TABLES}
    published = {
        name: root.read_json(f"{name}/{_VERSION_FILE}") for name in PUBLISHED_TABLES
    }
    if conflicts := [
        root / name
        for name in PUBLISHED_TABLES
        if published[name] is None and root.exists(name)
    ]:
        raise FileExistsError(
            f"{', '.join(conflicts)} exist, and are no published tables"
        )
    if stale := [name for name in MARTS if not warehouse.mart(name).is_current()]:
        raise RuntimeError(
            f"{', '.join(stale)} must be built from the current staging table first"
        )

    changed = [name for name in PUBLISHED_TABLES if published[name] != versions[name]]
    with root.new_workspace() as workspace:
        folders = {name: Folder(spark, f"{workspace.path}/{name}") for name in changed}
        run_in_parallel(
            spark,
            *(
                partial(_write, warehouse, name, folders[name], versions[name])
                for name in changed
            ),
        )
        for name in changed:
            if root.exists(name):
                Folder(spark, root / RETIRED_FOLDER).create()
                root.publish(name, f"{RETIRED_FOLDER}/{name}-{uuid4().hex[:12]}")
            root.publish(f"{workspace.name}/{name}", name)
    for name in PUBLISHED_TABLES:
        _register_external_table(
            spark,
            f"`{database or spark.catalog.currentDatabase()}`.{name}",
            root / name,
        )
    return {name: root / name for name in PUBLISHED_TABLES}


def _write(warehouse: Warehouse, name: str, folder: Folder, version: dict) -> None:
    df, partition_by = warehouse.read(name), None
    # Leave empty tables unpartitioned: a partitioned write would produce no file to infer the schema from.
    if name in (STAGING, FACT) and version:
        df = df.withColumn(
            MONTH_COLUMN, partition_by_period("invoice_date", MONTH).partition
        )
        partition_by = MONTH_COLUMN
    write_parquet(df, folder.path, partition_by)
    folder.publish_json(_VERSION_FILE, version)


def _register_external_table(spark: SparkSession, table: str, folder: str) -> None:
    catalog = spark.catalog
    with _catalog_lock:
        if catalog.tableExists(table):
            # Dropping an external table removes only its catalog entry. Other table types are not ours to drop.
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise FileExistsError(f"{table} exists, and is no published table")
            spark.sql(f"DROP TABLE {table}")
        if (
            MONTH_COLUMN
            in catalog.createTable(table, Folder(spark, folder).uri, "parquet").columns
        ):
            catalog.recoverPartitions(table)
