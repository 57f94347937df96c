"""Row numbers within groups without a per-group window.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task. A
department holding a third of all supplier rows would then be sorted by a single
task. ``rank_within_groups`` instead range-partitions the rows on
(group, order columns) over the whole cluster, numbers rows inside each sorted
partition and adds, per (group, partition), the number of the group's rows in
earlier partitions. The offsets table has one row per (group, partition), so it
stays small and the windows over it see at most one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.sources.tables import storage_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_within_groups(df: DataFrame, groups: list[str], order: list[Column],
                       name: str = "row_rank", amount: str | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, which must be total.

    With ``amount``, a decimal column, two more columns are added: ``running_total``, its sum from the group's
    first row up to this one, and ``group_total``.

    The order must break all ties (end it with a unique column) so that the
    numbering is deterministic. The numbered rows are checkpointed eagerly, so
    calling this runs one job.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    # Both uses below must see the same partitions. A recomputed range exchange
    # samples its bounds again, so the numbered rows are stored once in the
    # shared checkpoint folder (this also cuts the lineage).
    storage_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumns(
        {
            "_part": F.shiftright("_mid", _PART_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1)),
        }
    )
    sums, sums_before = [], []
    if amount:
        sums = [F.sum(amount).alias("_sum")]
        in_part = Window.partitionBy(*groups, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        numbered = numbered.withColumn("_so_far", F.sum(amount).over(in_part))
    per_part = numbered.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"), *sums
    )
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if amount:
        in_group = Window.partitionBy(*groups)
        sums_before = [F.sum("_sum").over(w).alias("_sum_before"), F.sum("_sum").over(in_group).alias("group_total")]
    offsets = per_part.select(
        *groups, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
        *sums_before,
    )
    offsets = offsets.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                             F.col("_part").alias("_opart"), "_first", "_before",
                             *(["_sum_before", "group_total"] if amount else []))
    cond = [numbered[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(groups)]
    joined = numbered.join(offsets, cond + [numbered["_part"] == offsets["_opart"]], "inner")
    ranked = joined.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
    if not amount:
        return ranked.select(*df.columns, name)
    running = F.coalesce("_sum_before", F.lit(0)) + F.coalesce("_so_far", F.lit(0))
    return ranked.select(*df.columns, name, running.alias("running_total"), "group_total")
