"""Whitening of embeddings: rotate and scale them so that their components are uncorrelated."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import stored

STEPS = 256
"""Steps into which one unit of an embedding is divided."""
COMPONENTS = 4
ROWS_AT_ONCE = 1024
WORD_BITS = 60
"""Sums travel as a high and a low part, so that neither outgrows a decimal."""

LIMIT = 10**38
"""Where Spark's decimals end."""

PARTS = "place long, high decimal(38,0), low decimal(38,0)"


@dataclass
class Whitening:
    """What is known of the vectors that were fitted, and the projection on their main components."""

    count: int
    sums: list[int]
    components: np.ndarray
    """One unit vector per column, by falling variance."""
    variances: np.ndarray
    explained: np.ndarray
    """Each component's share of the whole variance."""


def in_steps(embedding: Column) -> Column:
    """The vector in whole steps, or null if it, or an entry of it, is null or not finite."""
    entries = embedding.cast("array<double>")
    usable = F.forall(entries, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < math.inf))
    return F.when(usable, F.transform(entries, lambda entry: F.floor(entry * STEPS)))


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A bounded number of rows at a time, with their vectors as a matrix of integers."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            yield rows, rows["steps"].flatten().to_numpy().reshape(len(rows), size)


def exact(values: np.ndarray, room: int) -> np.ndarray:
    """The values as Python integers if ``room`` times their largest square might not fit 64 bits."""
    largest = max(abs(int(values.max())), abs(int(values.min()))) if values.size else 0
    return values if largest * largest * room < 1 << 62 else values.astype(object)


def in_parts(totals: list[int]) -> pa.RecordBatch:
    """Exact totals as rows that Spark can add up."""
    high, low = ([Decimal(part) for part in parts] for parts in zip(*(divmod(int(total), 1 << WORD_BITS) for total in totals)))
    wide = pa.decimal128(38, 0)
    return pa.RecordBatch.from_arrays([pa.array(range(len(high)), pa.int64()), pa.array(high, wide), pa.array(low, wide)], ["place", "high", "low"])


def sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each task's number of vectors and sum of every dimension."""
    totals = np.zeros(size + 1, object)
    for rows, vectors in matrices(batches, size):
        totals[0] += len(rows)
        totals[1:] += exact(vectors, ROWS_AT_ONCE).sum(axis=0)
    yield in_parts(totals.tolist())


def squares(batches: Iterator[pa.RecordBatch], centre: list[int]) -> Iterator[pa.RecordBatch]:
    """Each task's sums of squares of every centred dimension and of every sum of two dimensions.

    Row by row of the upper triangle; the diagonal has the dimensions alone.
    """
    size = len(centre)
    totals = [np.zeros(size - first, object) for first in range(size)]
    for _, vectors in matrices(batches, size):
        vectors = exact(vectors, 1)
        centred = exact(np.ascontiguousarray((vectors - np.array(centre, vectors.dtype)).T), 4 * ROWS_AT_ONCE)
        for first in range(size):
            both = centred[first:] + centred[first]
            both[0] = centred[first]
            totals[first] += (both * both).sum(axis=1)
    yield in_parts(np.concatenate(totals).tolist())


def added(parts: DataFrame) -> list[int]:
    """The totals over all tasks, in their order."""
    rows = parts.groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("place").collect()
    return [(int(row["high"]) << WORD_BITS) + int(row["low"]) for row in rows]


def fitted(vectors: DataFrame, size: int) -> Whitening:
    """Find the main components of distinct vectors (column ``steps``) from exact sums.

    The variance of a sum of two dimensions exceeds the sum of their variances by twice their
    covariance, so squares alone give the whole matrix. Vectors are centred at the whole number
    next to each mean before squaring; the rest of the mean is taken off exactly afterwards.
    """
    count, *totals = added(vectors.mapInArrow(partial(sums, size=size), PARTS))
    centre = [(2 * total + count) // (2 * count) for total in totals]
    squared = iter(added(vectors.mapInArrow(partial(squares, centre=centre), PARTS)))
    left = [total - count * middle for total, middle in zip(totals, centre)]
    triangle = [[next(squared) for _ in range(first, size)] for first in range(size)]

    def deviation(total: int, rest: int) -> int:
        return count * total - rest * rest

    alone = [deviation(triangle[place][0], left[place]) for place in range(size)]
    covariance = np.zeros((size, size))
    for first in range(size):
        covariance[first, first] = alone[first] / count**2
        for second in range(first + 1, size):
            both = deviation(triangle[first][second - first], left[first] + left[second])
            covariance[first, second] = covariance[second, first] = (both - alone[first] - alone[second]) / (2 * count**2)
    variances, components = np.linalg.eigh(covariance)
    largest = np.argsort(-variances, kind="stable")[:COMPONENTS]
    whole = sum(alone) / count**2
    flat = variances[largest] <= variances.max(initial=0) * size * np.finfo(float).eps
    return Whitening(
        count, totals, components[:, largest], np.where(flat, np.nan, variances[largest]), variances[largest] / whole if whole else np.full(len(largest), np.nan)
    )


def projected(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Each vector's distance from the mean and its whitened components."""
    for rows, vectors in matrices(batches, len(model.sums)):
        vectors = exact(vectors, model.count**2)
        offsets = vectors * model.count - np.array(model.sums, vectors.dtype)
        whitened = (offsets.astype(float) / model.count) @ model.components / np.sqrt(model.variances)
        offsets = exact(offsets, len(model.sums))
        distances = [Decimal(int(value)) if value < LIMIT else None for value in (offsets * offsets).sum(axis=1)]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel(), from_pandas=True), whitened.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array(distances, pa.decimal128(38, 0)), lists], ["vec_id", "deviation", "whitened"])


def identity_error(whitened: DataFrame, number: int) -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    entries = [
        F.covar_pop(F.col("whitened")[first], F.col("whitened")[second]) - float(first == second)
        for first in range(number)
        for second in range(first, number)
    ]
    return max(map(abs, whitened.agg(*entries).first())) if entries else 0.0


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """Project embeddings on their four main components, each scaled to variance 1.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Entries count in
    steps of 1/256. Returns a row for each vector and ``component`` (from 1, by falling variance):
    ``n``, the number of distinct vectors that means and covariances are taken over; ``deviation``,
    the squared distance from the mean, times ``n`` squared and exact; ``whitened``; ``explained``,
    the component's share of the whole variance; and ``identity_error``, the largest error of the
    whitened vectors' covariance.

    Vectors that are null or hold an entry that is null, infinite or not a number are left out, as
    are those with another length than most. Copies of a vector are fitted once but all returned.
    Where vectors vary in fewer than four directions, ``whitened`` is null for the others; a
    single vector has no variance to explain, so ``explained`` is null too. ``deviation`` is null
    from 10 ** 38 on, and entries beyond 64 bits count as the largest number of 64 bits. A table
    without usable vectors gives an empty result.
    """
    known = embeddings.select("vec_id", in_steps(F.col("embedding")).alias("steps")).where("size(steps) > 0")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sizes = known.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    known = known.where(F.size("steps") == sizes["size"])
    distinct = stored(known.select("steps").distinct(), "distinct-vectors")
    model = fitted(distinct, sizes["size"])
    project = partial(projected, model=model)
    types = "vec_id long, deviation decimal(38,0), whitened array<double>"
    number = len(model.variances)
    error = identity_error(distinct.selectExpr("0L AS vec_id", "steps").mapInArrow(project, types), int(np.isfinite(model.variances).sum()))
    explained = F.array(*(F.lit(None if math.isnan(share) else float(share)).cast("double") for share in model.explained))
    rows = known.select(F.col("vec_id").cast("long").alias("vec_id"), "steps").mapInArrow(project, types)
    rows = rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "found"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "found.whitened", "found.explained", F.lit(error).alias("identity_error"),
    )


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened embeddings of a folder, with deviations as 64-bit numbers (null where they are larger)."""
    rows = whitened_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
