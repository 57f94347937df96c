"""Publishing tables into the four layers: raw, staging, mart and audit.

Each layer is a catalog database. Every publish writes the table's rows into a
new version folder and points the catalog entry at it, so a table is replaced in
full on every run while nothing already stored is deleted: readers always see
the latest complete version, and earlier versions stay until an operator
retires them. Summary views are catalog views over stored rows.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "staging", "mart", "audit")
DEFAULT_PREFIX = "spendlens_"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream progress.

    This is the cluster's ``spark.checkpoint.dir``. Where it is unset, a local
    session uses a ``_checkpoints`` folder under its SQL warehouse; any other session
    is refused, since its executors could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, in the folder that driver and executors share."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and joins with the result can
    split heavy keys, because both of their sides are shuffled afresh.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """The session's SQL warehouse folder, where published layers live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def layer_database(layer: str, prefix: str = DEFAULT_PREFIX) -> str:
    return prefix + layer


def ensure_layer(spark: SparkSession, layer: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Create the layer's catalog database if absent; return its name."""
    db = layer_database(layer, prefix)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} COMMENT 'spendlens {layer} layer'")
    return db


def table_path(root: str, layer: str, name: str, prefix: str = DEFAULT_PREFIX) -> str:
    return f"{root.rstrip('/')}/{layer_database(layer, prefix)}/{name}"


def new_version() -> str:
    """A fresh, time-ordered folder name for one write."""
    return f"v={time.time_ns()}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, layer: str, name: str, root: str, description: str | None = None,
                  prefix: str = DEFAULT_PREFIX, partition_by: str | None = None,
                  cluster_by: tuple[str, ...] = (), tiebreak: str | None = None) -> str:
    """Create the layer if absent and replace ``layer.name`` with ``df``.

    The rows are stored as Parquet in a new version folder under
    ``root/<layer>/<name>`` and the catalog entry is (re)created over it; the
    previous version's files are left in place. With ``partition_by`` the rows
    are written month-partitioned and sorted by the cluster columns within files:
    rows are range-partitioned on (month, cluster columns, tiebreak), so month filters
    prune folders and filters on a cluster column skip row groups. The unique
    ``tiebreak`` lets a supplier that holds a large share of a month be split.
    Returns the qualified table name.
    """
    spark = df.sparkSession
    db = ensure_layer(spark, layer, prefix)
    qualified = f"{_quote(db)}.{_quote(name)}"
    if partition_by:
        cols = [partition_by, *cluster_by] + ([tiebreak] if tiebreak else [])
        df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    location = f"{table_path(root, layer, name, prefix)}/{new_version()}"
    # The location is new, so "overwrite" only replaces the catalog entry: the
    # previous external table is unregistered, its files stay where they are.
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(qualified)
    if description:
        text = description.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('comment' = '{text}')")
    return qualified


def publish_view(df: DataFrame, layer: str, name: str, root: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Publish ``df`` as a catalog view that other sessions can read.

    The rows are stored as the table ``<name>_rows`` and the view selects them, so it shows the
    state of the last publish. Returns the qualified view name.
    """
    rows = publish_table(df, layer, f"{name}_rows", root, f"Rows of the view {name}", prefix)
    view = f"{_quote(layer_database(layer, prefix))}.{_quote(name)}"
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {rows}")
    return view
