"""Remove every passage of 400 bytes that the corpus has more than once, by prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from spendlens.llm.repeats import Passages, Stretches, anchored, covered, with_ranges
from spendlens.llm.words import ODD, mixed, slices, text_column

WINDOW = 400
"""Bytes in a passage."""
TRIGGER = 64
"""Bytes under the rolling hash whose smallest values cut texts into phrases."""

BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
"""A random number for each byte."""


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def rolling_hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes, as a difference of two sums over the text's powers."""
    if len(letters) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[letters] * powers(int(ODD), len(letters)), out=sums[1:])
    back = powers(pow(int(ODD), -1, 1 << 64), len(letters) - length + 1)
    return mixed((sums[length:] - sums[: len(sums) - length]) * back)


def byte_stretches(texts: pa.Array) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """Cut texts into phrases at triggers: the smallest rolling hash inside every passage.

    All passages of a phrase hold its trigger, and equal passages hold the same one.
    """
    texts = pa.concat_arrays([texts, pa.array([], pa.string())])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1].astype(np.int64)
    letters = np.frombuffer(data, np.uint8)[: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    values = rolling_hashes(letters, TRIGGER)
    values = np.concatenate([values, np.full(len(letters) - len(values), np.iinfo(np.uint64).max)])
    return anchored(values, values, ends, WINDOW, 0, WINDOW - TRIGGER), ends, letters


def suffix_hashes(phrases: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Hashes of the first 400 bytes of the suffixes that begin in each phrase."""
    letters = np.frombuffer(b"".join(phrases.to_pylist()), np.uint8)
    hashes = rolling_hashes(letters, WINDOW)
    begins = np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1)
    return hashes[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


BYTE_PASSAGES = Passages(
    length=WINDOW,
    stretches=byte_stretches,
    content=lambda letters, first, last: letters[first : last + WINDOW].tobytes(),
    hashes=suffix_hashes,
    first_stays=False,
    slice_bytes=1 << 20,
)


def without_repeated_bytes(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """For every row its bytes, those removed, the removed runs and the remaining bytes, ``kept``.

    A byte goes if it lies in a string of 400 bytes that also starts anywhere else in the corpus, in
    the same document too. Strings are judged on the texts as given and never cross documents.

    Phrases end in the text that their last passages need, so a passage lies whole in one phrase.
    Phrases whose trigger is found once are dropped. The suffixes of the others are put in order of
    their first 400 bytes' hashes, where repeats are neighbours.

    Null and empty texts have no bytes. Repeated rows are copies of each other, so from 400 bytes on
    nothing is left of them. Other columns of ``documents`` stay, unless they bear a new one's name.
    A single text needs about 50 bytes of memory for each of its own and must be under 256 MB.

    ``kept`` is binary. With ``as_text`` it is a string, without the rest of characters that a cut splits.
    """
    counts = ("n_bytes", "n_removed", "n_spans")
    documents = documents.drop(*counts, "kept")
    schema = StructType([*documents.schema, *(StructField(name, LongType()) for name in counts)])
    names = schema.add("kept", "string" if as_text else "binary").names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BYTE_PASSAGES.slice_bytes):
            *columns, ranges = batch.columns
            texts = pa.concat_arrays([text_column(batch["text"]), pa.array([], pa.string())])
            lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.insert(np.cumsum(lengths), 0, 0)
            letters = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
            gone = covered(ranges, ends[:-1], len(letters))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[ends[:-1][lengths > 0]] = gone[ends[:-1][lengths > 0]]
            count = lambda marks: np.diff(np.insert(np.cumsum(marks), 0, 0)[ends])
            removed = count(gone)
            kept = np.insert(np.cumsum(lengths - removed), 0, 0).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(kept), pa.py_buffer(letters[~gone].copy())])
            if as_text:
                kept = pa.array((content.decode("utf-8", "ignore") for content in kept.to_pylist()), pa.string())
            columns += [pa.array(x) for x in (lengths, removed, count(opens))]
            yield pa.RecordBatch.from_arrays([*columns, kept], names)

    return with_ranges(documents, BYTE_PASSAGES).mapInArrow(cut, schema)


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of what is left of every document of a folder."""
    kept = without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
