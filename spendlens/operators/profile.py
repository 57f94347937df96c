"""Profiles of text tables: how full, varied and long each column is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the given tables, all of whose columns are text.

    Every row is read once and laid out as one value per column. Equal values are
    counted inside each task first, so even a value that fills half a column is
    shuffled once per task, and exact distinct counts need no second pass.

    Null and the empty text both count as missing. Case, accents and surrounding
    spaces tell values apart. ``description`` is the column's comment.
    """
    columns = [
        (name, field.name, place, field.metadata.get("comment"))
        for name, table in tables.items()
        for place, field in enumerate(table.schema, start=1)
    ]
    cells = [
        table.select(
            F.lit(name).alias("table_name"),
            F.posexplode(F.array(*(F.coalesce(F.col(f"`{column}`"), F.lit("")) for column in table.columns))).alias("position", "value"),
        )
        for name, table in tables.items()
    ]
    counts = reduce(DataFrame.unionAll, cells).groupBy("table_name", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value") == ""
    found = counts.groupBy("table_name", (F.col("position") + 1).alias("position")).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(missing, F.col("n"))).alias("missing_count"),
        F.count_if(~missing).alias("distinct_count"),
        F.max(F.when(~missing, F.length("value"))).alias("max_length"),
    )
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        columns, "table_name string, column_name string, position int, description string"
    )
    return listed.join(found, ["table_name", "position"], "left").select(
        "table_name", "column_name", "position",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("row_count", "missing_count", "distinct_count")),
        "max_length", "description",
    )
