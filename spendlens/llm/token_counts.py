"""Token counts under a unigram tokenizer, without building the tokens."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from spendlens.llm.shared import kept_in_worker
from spendlens.llm.words import slices, text_column

SPACE = "▁"
"""The letter that stands for a space in a vocabulary."""
UNKNOWN_PENALTY = 10.0
"""How far an unknown character scores below the worst piece."""
KEPT_WORDS = 500_000
"""Words whose count a Python worker remembers; beyond this it forgets them and goes on."""

Vocabulary = list[tuple[str, float]]


def piece_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece file with log probabilities.

    Byte-pair files hold ranks, no probabilities. By Zipf's law the piece of rank r gets log(1 / (r + 1)).
    Control pieces and pieces that users defined are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    ranks = {number: -model.get_score(number) for number in numbers}
    usable = [number for number in numbers if not model.is_control(number) and not model.is_unknown(number) and ranks[number] < 1e9]
    return [(model.id_to_piece(number), -math.log(ranks[number] + 1)) for number in usable]


class PieceCounter:
    """The number of pieces, and their summed score, of a text's best segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self.matcher = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        names = {piece for piece, _ in vocabulary}
        self.has_bytes = all(f"<0x{byte:02X}>" in names for byte in range(256))
        self.known: dict[str, tuple[int, float]] = {}

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of one stretch of text, each place keeping only its best way to get there.

        The automaton lists the matches that end at a place from the longest to the shortest. A match
        replaces the best so far only if it scores higher, so the longest last piece wins a tie, as in
        the tokenizers library. Where no piece covers a single character, the character counts as
        unknown: as its bytes if the vocabulary has them, else neighbouring ones together as one piece.
        """
        size = len(text)
        scores, counts, unknown = [0.0] + [-math.inf] * size, [0] * (size + 1), [False] * (size + 1)
        place, single = 0, False

        def close(end: int, single: bool) -> None:
            if not single and scores[end - 1] + self.unknown > scores[end]:
                scores[end] = scores[end - 1] + self.unknown
                more = len(text[end - 1].encode("utf-8", "replace")) if self.has_bytes else not unknown[end - 1]
                counts[end], unknown[end] = counts[end - 1] + more, True

        for last, (length, score) in self.matcher.iter(text):
            while place < last:
                place += 1
                close(place, single)
                single = False
            start = last + 1 - length
            single |= length == 1
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1], unknown[last + 1] = scores[start] + score, counts[start] + 1, False
        while place < size:
            place += 1
            close(place, single)
            single = False
        return counts[size], scores[size]

    def count_text(self, text: str) -> tuple[int, float]:
        """Pieces and score of a text. Every space opens a word, and so does the text's start."""
        if not text:
            return 0, 0.0
        text = text.replace(" ", SPACE)
        words = text.removeprefix(SPACE).split(SPACE)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.count(SPACE + word)
        counts, scores = zip(*map(self.known.__getitem__, words))
        return sum(counts), sum(scores)


def token_counts(documents: DataFrame, model: str) -> DataFrame:
    """Count the pieces of every document under the vocabulary of a SentencePiece file.

    Returns ``doc_id``, ``n_tokens`` and ``log_score``, the summed log probability of the pieces.
    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no pieces.
    Repeated rows give repeated results, an empty table an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(("pieces", model), lambda: PieceCounter(piece_vocabulary(model)))
        for batch in slices(batches):
            found = [counter.count_text(text) for text in text_column(batch["text"]).to_pylist()]
            counts, scores = zip(*found)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "log_score"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, log_score double")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), model)
