"""Helpers shared by the jobs: dedup, bounded broadcasts, one-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables (monthly series, savings rows, category- and area-level results)
# are broadcast only when they hold at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job on the lookup side only. Beyond the bound the
    frame is returned unchanged and Spark plans a shuffle join (adaptive execution
    may still switch to a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_by_heavy_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may stand in a large share of the rows of ``df``.

    ``lookup`` has each key once. Its rows are hashed in each task and those of ``df`` stream past them, so a
    heavy key takes no memory for its rows, which a sort would. A hash of the key takes part in the join. Both
    sides are then dealt out for this join alone, rather than once for it and all later steps on the same key, so
    adaptive execution can split a heavy key's rows among tasks, and later steps deal them out by their own, finer keys.
    """
    hashed = F.xxhash64(key)
    lookup = lookup.withColumn("_hash", hashed).hint("shuffle_hash")
    return df.withColumn("_hash", hashed).join(lookup, ["_hash", key], "left").drop("_hash")


def smallest_first(cols: list[Column]) -> Column:
    """A struct whose ordering is the columns ascending with nulls last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def keep_smallest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order_cols`` are smallest, nulls last.

    Written as a grouped ``min`` over a struct rather than a ``row_number`` window:
    the aggregation combines map-side, so a key repeated in a large share of the
    rows is reduced inside each task before the shuffle. The kept row is read back
    from the ordering fields, so only columns outside ``order_cols`` travel besides.
    """
    others = [c for c in df.columns if c != key and c not in order_cols]
    order = smallest_first([F.col(c) for c in order_cols])
    packed = F.struct(order.alias("o"), *[F.col(c).alias(f"r{i}") for i, c in enumerate(others)])
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    kept = {c: F.col(f"_best.o.v{i}") for i, c in enumerate(order_cols)}
    kept |= {c: F.col(f"_best.r{i}") for i, c in enumerate(others)}
    return best.select(*[F.col(c) if c == key else kept[c].alias(c) for c in df.columns])


def one_row(df: DataFrame, **scalars: Column) -> DataFrame:
    """A one-row frame of named scalar subquery values.

    ``df`` only supplies the session and a single row carrier; each value is an
    uncorrelated scalar subquery that Spark evaluates once.
    """
    carrier = df.sparkSession.range(1)
    return carrier.select(*[v.alias(k) for k, v in scalars.items()])
