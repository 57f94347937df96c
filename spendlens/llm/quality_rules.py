"""Quality rules: reject documents that are short, full of symbols, or repeat themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.words import Words, covered_by, joined, mixed, slices, split_words, text_column, window_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
"""Largest share of a document's words' characters on lines seen before."""
MAX_REPEATED_CHARACTERS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
"""Largest share of characters inside further copies of runs of so many words."""
FRAME_LINES = 2
"""A header may return as the footer: one of the last lines may equal one of so many first ones."""

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, dup_line_chars long, "
    + ", ".join(f"repeat_chars_{n} long" for n in MAX_REPEATED_CHARACTERS)
)


def repeated_windows(words: Words, hashes: np.ndarray, length: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of ``length`` words that their own document has at least twice, and those of them that are not the first.

    ``among`` limits the search to these starts: only where a shorter run repeats can a longer one.
    """
    if len(words.codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    documents = words.documents
    starts = np.arange(len(hashes) - length + 1) if among is None else among[among + length <= len(hashes)]
    starts = starts[documents[starts] == documents[starts + length - 1]]
    keys = joined(window_hashes(hashes, length)[starts], mixed(documents[starts].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    later = np.zeros(len(keys), bool)
    later[1:] = keys[1:] == keys[:-1]
    twice = later.copy()
    twice[:-1] |= later[1:]
    return np.sort(starts[order[twice]]), np.sort(starts[order[later]])


def footers(texts: pa.Array, words: Words, documents: np.ndarray) -> np.ndarray:
    """Which words stand on a closing line that repeats the header, for the given documents."""
    marks = np.zeros(len(words.codes), bool)
    for document in documents.tolist():
        lines = [line.split() for line in texts[document].as_py().encode().split(b"\n")]
        lines = [line for line in lines if line]
        end = words.offsets[document + 1]
        for line in lines[: FRAME_LINES - 1 : -1][:FRAME_LINES]:
            if line in lines[:FRAME_LINES]:
                marks[end - len(line) : end] = True
                break
            end -= len(line)
    return marks


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines with a word that equal an earlier line, and the bytes of such lines' words."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.values.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    documents = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    filled = pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy(zero_copy_only=False) > 0
    squeezed = pc.utf8_length(pc.replace_substring_regex(coded.dictionary, r"[\x20\x09-\x0D]+", ""))
    characters = squeezed.to_numpy(zero_copy_only=False)
    later = np.ones(len(codes), bool)
    later[np.unique(documents * (len(filled) + 1) + codes, return_index=True)[1]] = False
    later &= filled[codes]
    number = len(texts)
    return np.bincount(documents[later], minlength=number), np.bincount(
        documents[later], weights=characters[codes[later]], minlength=number
    )


def count_symbols(texts: pa.Array) -> np.ndarray:
    """How many characters of ``SYMBOLS`` each text has."""
    return sum(pc.count_substring(texts, chr(symbol)).to_numpy(zero_copy_only=False).astype(np.int64) for symbol in SYMBOLS)


def figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the rules look at, and the verdict, for each text."""
    words = split_words(texts)
    number, documents = len(texts), words.documents
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]

    def characters(marks: np.ndarray) -> np.ndarray:
        return np.bincount(documents[marks], lengths[marks], number).astype(np.int64)

    n_words, word_chars = np.diff(words.offsets), characters(np.ones(len(lengths), bool))
    hashes = mixed(words.codes.astype(np.uint64) + np.uint64(1))
    starts, _ = repeated_windows(words, hashes, 3)
    repeated = np.bincount(documents[covered_by(starts, 3, len(lengths))], minlength=number)
    dup_lines, dup_line_chars = repeated_lines(texts)
    symbols = count_symbols(texts)
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED_WORDS * n_words)
    kept = ~base_failed & (symbols <= MAX_SYMBOLS_PER_WORD * n_words) & (dup_line_chars <= MAX_DUPLICATE_LINES * word_chars)
    found = {"n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated}
    found |= {"base_failed": base_failed, "kept": kept, "dup_line_chars": dup_line_chars.astype(np.int64)}
    counted = None
    for length, share in MAX_REPEATED_CHARACTERS.items():
        starts, later = repeated_windows(words, hashes, length, starts)
        if counted is None:
            counted = ~footers(texts, words, np.unique(documents[later]))
        found[f"repeat_chars_{length}"] = characters(covered_by(later, length, len(lengths)) & counted)
        found["kept"] = found["kept"] & (found[f"repeat_chars_{length}"] <= share * word_chars)
    return found


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures and verdict of every document."""
    for batch in slices(batches):
        found = {"doc_id": batch["doc_id"].cast(pa.int64())} | {name: pa.array(x) for name, x in figures(text_column(batch["text"])).items()}
        yield pa.RecordBatch.from_arrays(list(found.values()), list(found))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Measure repetition and symbols of every document and say which documents to keep.

    Words are runs of anything but ASCII white space. Rolling hashes find runs of 3 to 10 words
    that a document has more than once; the characters inside their further copies and on repeated
    lines are set against all characters of words. One of the last two lines may repeat one of the
    first two, so a short document can close with its header. Needs ``doc_id`` and ``text``; other
    columns are ignored.

    Null and empty texts have no words and are rejected, like all texts under 50 words. Repeated
    rows give repeated results. An empty table gives an empty result. A text longer than a few
    megabytes is measured by itself, at some 20 times its size in memory.
    """
    return documents.select("doc_id", "text").mapInArrow(measure, SCHEMA)


def kept_by_rules(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that :func:`quality_rules` says to keep."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(figures(text_column(batch["text"]))["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdicts of all documents of a folder."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
