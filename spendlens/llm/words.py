"""Words of whole batches of texts as numpy arrays, cut and numbered by Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
"""Text handled at once inside a task, unless a single document is longer."""

ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of consecutive documents. Document i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    codes: np.ndarray
    """For each word, its place in ``vocabulary``."""
    offsets: np.ndarray
    vocabulary: pa.Array
    """The distinct words."""

    @property
    def documents(self) -> np.ndarray:
        """For each word, the number of its document."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every task."""
        names = self.vocabulary.cast(pa.binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[self.codes]


def text_column(column: pa.Array) -> pa.Array:
    """The column as Arrow strings with 32-bit offsets, null as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def pieces(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``size`` bytes, so memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, stop - start
        start = stop


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in runs that hold about ``size`` bytes of ``column``."""
    for batch in batches:
        for start, length in pieces(batch[column], size):
            yield batch.slice(start, length)


def rewritten(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with every byte replaced through a table of 256 bytes that keeps bytes over 127."""
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else pa.array(texts.to_pylist(), pa.string())
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(table[np.frombuffer(data, np.uint8)]))


def split_words(texts: pa.Array) -> Words:
    """Cut texts at ASCII white space (space, tab, line feed, vertical tab, form feed, return)."""
    lists = pc.ascii_split_whitespace(texts)
    offsets, words = lists.offsets.to_numpy().astype(np.int64), lists.values
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled).as_py() and len(words):
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        offsets, words = before[offsets], words.filter(filled)
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), offsets, coded.dictionary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mixed(left * np.uint64(3) + mixed(right))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` values; a run starts at each place that has room for it."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    result, covered, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            part = power[covered : covered + count]
            result = part if result is None else joined(result, part)
            covered += size
        if covered == length:
            return result
        power = joined(power[:-size], power[size:])
        size *= 2


def covered_by(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0

