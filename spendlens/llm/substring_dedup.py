"""Remove passages of 50 words that an earlier document already has, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.repeats import Passages, Stretches, anchored, covered, with_ranges
from spendlens.llm.words import SLICE_BYTES, joined, mixed, slices, split_words, text_column, window_hashes

WINDOW = 50
"""Words in a passage."""
ROUNDS = 3
"""Rounds of pairing. A symbol then spans up to 2 ** ROUNDS words."""
KEY_WORDS = 8
"""Passages are compared if they share symbols in a row that span at least this many words."""


def recompress(names: np.ndarray, borders: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and first places of the symbols that are left after some rounds of pairing.

    In each round every symbol's name puts it on the left or the right side, and a left one joins a
    right one that follows it in the same text. The pair's name is a hash of both names, the same
    wherever the pair occurs, so all tasks name alike without a common dictionary. Runs of one symbol
    never pair. Equal stretches of text get equal symbols but near their borders: a round can change
    one symbol at each end.
    """
    places = np.arange(len(names))
    for turn in range(rounds):
        left = (mixed(names ^ np.uint64(turn)) >> np.uint64(63)).astype(bool)
        pairs = left[:-1] & ~left[1:] & ~np.isin(places[1:], borders)
        heads = np.flatnonzero(pairs)
        names = names.copy()
        names[heads] = joined(names[heads], names[heads + 1])
        stays = np.ones(len(names), bool)
        stays[heads + 1] = False
        names, places = names[stays], places[stays]
    return names, places


def phrase_names(names: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each symbol one name for it and those that follow it, until they span ``KEY_WORDS`` words."""
    phrases = names.copy()
    for further in range(1, KEY_WORDS):
        short = np.flatnonzero(places[further:] - places[:-further] < KEY_WORDS)
        phrases[short] = joined(phrases[short], names[short + further])
    return phrases


def word_stretches(texts: pa.Array) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """Assign each passage the smallest symbol that lies so deep inside it that its text alone decides on it.

    The key that passages have to share is the name of the phrase of symbols that starts there.
    """
    words = split_words(texts)
    hashes, total = words.hashes() if len(words.codes) else np.zeros(0, np.uint64), len(words.codes)
    names, places = recompress(hashes, words.offsets, ROUNDS)
    values, keys = np.full(total, np.iinfo(np.uint64).max), np.zeros(total, np.uint64)
    values[places], keys[places] = mixed(names), phrase_names(names, places)
    unsure, span = 2**ROUNDS - 1, 2**ROUNDS
    farthest = WINDOW - (KEY_WORDS - 1 + span + unsure)
    return anchored(values, keys, words.offsets, WINDOW, unsure, farthest), words.offsets, window_hashes(hashes, WINDOW)


WORD_PASSAGES = Passages(
    length=WINDOW,
    stretches=word_stretches,
    content=lambda windows, first, last: windows[first : last + 1].tobytes(),
    hashes=lambda contents, _: np.frombuffer(b"".join(contents.to_pylist()), np.uint64),
    first_stays=True,
    slice_bytes=SLICE_BYTES,
)


def remaining_words(texts: pa.Array, ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each text: its words, how many of them lie in its ranges, and the others joined by spaces."""
    words = split_words(texts)
    gone = covered(ranges, words.offsets[:-1], len(words.codes))
    removed = np.bincount(words.documents[gone], minlength=len(texts))
    ends = np.cumsum(np.diff(words.offsets) - removed)
    lists = pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()), words.vocabulary.take(pa.array(words.codes[~gone])))
    return np.diff(words.offsets), removed, pc.binary_join(lists, " ").to_pylist()


def without_repeated_words(documents: DataFrame) -> DataFrame:
    """For every document: its words, those removed, and the remaining ``text``.

    A word goes if it lies in a passage of 50 words that also starts in a document with a smaller id;
    the first document keeps it. Passages are judged on the texts as given. Null and empty texts have
    no words. Rows that share an id never remove each other's words; a missing id counts as the
    smallest. Needs ``doc_id`` and ``text``; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, removed, kept = remaining_words(text_column(batch["text"]), batch["passage_ranges"])
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(n_words), pa.array(removed), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    found = with_ranges(documents.select("doc_id", "text"), WORD_PASSAGES)
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of what is left of every document of a folder."""
    kept = without_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")
