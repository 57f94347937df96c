"""Find passages of benchmark items in documents; cut them out or remove the documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm.words import Words, rewritten, slices, split_words, text_column

WINDOW = 13
"""Words in a row that count as a benchmark passage."""
MIN_COVERAGE = 0.05
"""Share of a document's words inside such passages from which it counts as contaminated."""
AUTOMATON_BYTES = 4 << 20
"""About how much benchmark text one automaton holds; larger benchmarks get several."""

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[0x80:] = np.arange(0x80, 0x100)
LETTERS[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
LETTERS[ord("a") : ord("z") + 1] = LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
"""Lower-cases A to Z and turns every other ASCII character but digits and letters into a space."""


WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
"""A word of :func:`normal_words` where it stands in its text."""


def normal_words(texts: pa.Array) -> Words:
    """Words as runs of letters, digits and anything beyond ASCII, in lower case."""
    return split_words(rewritten(texts, LETTERS))


@dataclass
class PassageAutomaton:
    """Suffix automaton of all benchmark items, over numbered words.

    Items are joined by separators that no document has, so a match never runs from one into the next.
    """

    window: int
    numbers: dict[str, int] = field(default_factory=dict)
    after: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set[str]] = field(default_factory=lambda: [set()])
    short: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    """Items under a window's length, by the state that holds them."""
    shortest: int = 0

    @classmethod
    def of(cls, items: list[tuple[str, list[str]]], window: int) -> PassageAutomaton:
        """The automaton of items given as names with their words."""
        self, last = cls(window, shortest=min([window, *(len(words) for _, words in items)])), 0
        coded = [(name, [self.numbers.setdefault(word, len(self.numbers)) for word in words]) for name, words in items]
        for separator, (name, words) in enumerate(coded, start=1):
            for word in (*words, -separator):
                last = self.extend(last, word)
                self.items[last].add(name)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
        for name, words in coded:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.after[state][word]
                self.short.setdefault(state, []).append((len(words), name))
        return self

    def add_state(self, length: int, after: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.after.append(after)
        self.link.append(link)
        self.items.append(set())
        return len(self.length) - 1

    def extend(self, last: int, word: int) -> int:
        """Append a word to the text whose whole length ends in state ``last``."""
        new, state = self.add_state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.after[state][word]
            if self.length[target] > self.length[state] + 1:
                split = self.add_state(self.length[state] + 1, dict(self.after[target]), self.link[target])
                self.link[target] = split
                while state >= 0 and self.after[state].get(word) == target:
                    self.after[state][word] = split
                    state = self.link[state]
                target = split
            self.link[new] = target
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """End, length and items of the benchmark windows in a stretch of words.

        Each word extends the longest match so far, or shortens it until it can be extended.
        """
        state = matched = 0
        for end, word in enumerate(words, start=1):
            while state and word not in self.after[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.after[state]:
                state, matched = self.after[state][word], matched + 1
            holder, reach = state, matched
            while holder > 0 and (self.short or reach >= self.window):
                if reach >= self.window > self.length[self.link[holder]]:
                    yield end, self.window, self.items[holder]
                for size, name in self.short.get(holder, ()):
                    if size <= reach:
                        yield end, size, {name}
                holder = self.link[holder]
                reach = self.length[holder]


def passage_automata(benchmark: DataFrame, window: int) -> list[Broadcast[bytes]]:
    """Build the automata of a benchmark table (``item_id``, ``text``) and send them to the workers.

    Items without an id or without words are left out. Items are dealt by a hash to as many automata
    as the benchmark's size asks for, and built one automaton at a time.
    """
    filled = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number, shared = max(1, -(-size // AUTOMATON_BYTES)), []
    for place in range(number):
        rows = filled.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == place).collect()
        words = normal_words(pa.array([row["text"] for row in rows], pa.string()))
        names = words.vocabulary.to_pylist()
        parts = [[names[code] for code in words.codes[start:end]] for start, end in zip(words.offsets[:-1], words.offsets[1:])]
        automaton = PassageAutomaton.of([(row["item_id"], part) for row, part in zip(rows, parts) if part], window)
        shared.append(benchmark.sparkSession.sparkContext.broadcast(compress(cloudpickle.dumps(automaton), 1)))
    return shared


class Passages:
    """Benchmark passages in some texts, gathered from one automaton after the other."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = normal_words(texts)
        self.n_words = np.diff(self.words.offsets)
        self.hit = np.zeros(len(self.words.codes), bool)
        """For each word, whether it lies inside a passage."""
        self.items: list[set[str]] = [set() for _ in range(len(texts))]
        """For each text, the items that its passages belong to."""

    @property
    def n_hit(self) -> np.ndarray:
        """For each text, its words inside passages."""
        return np.bincount(self.words.documents[self.hit], minlength=len(self.items))

    def search(self, automaton: PassageAutomaton) -> None:
        """Add the passages of one automaton's items."""
        words = self.words
        numbers = np.array([automaton.numbers.get(word, -1) for word in words.vocabulary.to_pylist()], np.int64)
        codes = numbers[words.codes] if len(numbers) else words.codes
        known = np.concatenate([[False], codes >= 0, [False]])
        starts, ends = np.flatnonzero(known[1:] & ~known[:-1]), np.flatnonzero(known[:-1] & ~known[1:])
        if automaton.numbers:
            for start, end in zip(*(x[ends - starts >= automaton.shortest].tolist() for x in (starts, ends))):
                borders = words.offsets[np.searchsorted(words.offsets, start, side="right") : np.searchsorted(words.offsets, end)]
                for first, last in zip([start, *borders.tolist()], [*borders.tolist(), end]):
                    document = int(np.searchsorted(words.offsets, first, side="right")) - 1
                    for at, size, names in automaton.matches(codes[first:last].tolist()):
                        self.hit[first + at - size : first + at] = True
                        self.items[document] |= names

    def spans(self, place: int, text: str) -> list[tuple[int, int]]:
        """Start and end, in characters, of the runs of hit words in the text at a place."""
        hit = self.hit[self.words.offsets[place] : self.words.offsets[place + 1]]
        if not hit.any():
            return []
        change = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        words = [word.span() for word in WORD.finditer(text)]
        return [(words[first][0], words[end - 1][1]) for first, end in zip(np.flatnonzero(change > 0), np.flatnonzero(change < 0))]


def find_passages(batches: Iterator[pa.RecordBatch], shared: list[Broadcast[bytes]]) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    """The rows in runs of bounded size, with their passages.

    A single automaton stays loaded. Of several, one at a time is loaded and searches a whole batch.
    """
    load = lambda each: cloudpickle.loads(decompress(each.value))
    only = load(shared[0]) if len(shared) == 1 else None
    for batch in batches:
        for group in ([part] for part in slices([batch])) if only else [list(slices([batch]))]:
            found = [Passages(text_column(part["text"])) for part in group]
            for each in shared:
                search_all(found, only or load(each))
            yield from zip(group, found)


def search_all(found: list[Passages], automaton: PassageAutomaton) -> None:
    for passages in found:
        passages.search(automaton)


def is_contaminated(n_words: np.ndarray, n_hit: np.ndarray, coverage: float) -> np.ndarray:
    return (n_hit > 0) & (n_hit >= coverage * n_words)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = MIN_COVERAGE) -> DataFrame:
    """Measure how much of every document consists of benchmark passages.

    A passage is ``window`` consecutive words of an item, or all words of a shorter item. Returns for
    each document its words, those inside passages, the number of items they come from, a digest of
    the items' sorted ids, and whether the share of such words reaches ``coverage``.

    Null and empty texts have no words and are clean. Repeated documents give repeated results;
    repeated items count once. Without documents or items nothing is found. Other columns are ignored.
    """
    shared = passage_automata(benchmark, window)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in find_passages(batches, shared):
            n_words, n_hit = found.n_words, found.n_hit
            digests = [sha256(",".join(sorted(names)).encode()).hexdigest() for names in found.items]
            columns = [pa.array(n_words), pa.array(n_hit), pa.array(map(len, found.items), pa.int64()), pa.array(digests, pa.string())]
            columns = [batch["doc_id"].cast(pa.int64()), *columns, pa.array(is_contaminated(n_words, n_hit, coverage))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return documents.select("doc_id", "text").mapInArrow(measure, schema)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents, with all their columns, whose share of benchmark passages stays under ``coverage``."""
    shared = passage_automata(benchmark, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in find_passages(batches, shared):
            yield batch.filter(pa.array(~is_contaminated(found.n_words, found.n_hit, coverage)))

    return documents.mapInArrow(clean, documents.schema)


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents with their benchmark passages and the text without them.

    Adds ``spans``, the ``start`` and ``end`` of each passage in characters from 0, ``kept``, the text
    outside of them, and ``contaminated`` as in :func:`contamination`; columns of these names are
    replaced. Passages that touch or overlap are one span. Texts without a passage stay as they are.
    """
    shared = passage_automata(benchmark, window)
    documents = documents.drop("spans", "kept", "contaminated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in find_passages(batches, shared):
            texts = batch["text"].to_pylist()
            spans = [found.spans(place, text or "") for place, text in enumerate(texts)]
            for place, gone in enumerate(spans):
                if gone:
                    borders = zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), None])
                    texts[place] = "".join(texts[place][start:end] for start, end in borders)
            named = pa.array([[{"start": start, "end": end} for start, end in gone] for gone in spans], SPANS)
            columns = [*batch.columns, named, pa.array(texts, pa.string()), pa.array(is_contaminated(found.n_words, found.n_hit, coverage))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "spans", "kept", "contaminated"])

    added = StructType.fromDDL("spans array<struct<start: int, end: int>>, kept string, contaminated boolean")
    return documents.mapInArrow(cut, StructType([*documents.schema, *added]))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a folder."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
