"""Predict the language of documents from word frequencies, with character n-grams for unseen words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.words import Words, slices, split_words, text_column

SAMPLE_DOCUMENTS = 20_000
"""About how many labelled documents a model is fitted on, at most. This also bounds what it knows."""
NGRAM = 4
"""Longest character n-gram. Words are padded with a space on both sides."""
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: one row for each feature, one column for each language."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray

    def score_word(self, word: str) -> np.ndarray:
        """A known word's own scores, else the mean over its known n-grams of the longest length that has any."""
        padded = f" {word} "
        if padded in self.rows:
            return self.scores[self.rows[padded]]
        for length in range(NGRAM, 0, -1):
            found = [self.rows[name] for name in ngrams(padded, length) if name in self.rows]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def ngrams(padded: str, length: int) -> list[str]:
    """Character n-grams of a padded word. Their first character tells them from whole words."""
    return [f"\t{padded[start : start + length]}" for start in range(len(padded) - length + 1)]


def letter_words(texts: pa.Array) -> Words:
    """Words as runs of letters of any script, in lower case."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " "))


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    Every language may give an equal part of ``sample`` documents, chosen by a hash of their text,
    so one with few documents is learned from all of them. All words and n-grams found are kept.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = usable.groupBy("lang").count()
    room = sample / max(1, sizes.count())
    shares = sizes.select("lang", F.least(F.lit(1.0), room / F.col("count")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = usable.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages = batch["lang"].to_pylist()
            words = letter_words(text_column(batch["text"]))
            names = words.vocabulary.to_pylist()
            for language in sorted(set(languages)):
                codes = words.codes[np.array([name == language for name in languages])[words.documents]]
                found: Counter[str] = Counter()
                for code, number in zip(*(x.tolist() for x in np.unique(codes, return_counts=True))):
                    padded = f" {names[code]} "
                    found[padded] += number
                    for length in range(1, NGRAM + 1):
                        for name in ngrams(padded, length):
                            found[name] += number
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(found), "feature": list(found), "n": list(found.values())})

    counts = chosen.mapInArrow(count, "lang string, feature string, n long").groupBy("feature", "lang").agg(F.sum("n").alias("n"))
    found = counts.orderBy("feature", "lang").toArrow().combine_chunks()
    features, languages = (pc.unique(found[name]) for name in ("feature", "lang"))
    languages = pa.array(sorted(languages.to_pylist()), pa.string())
    row, column = (pc.index_in(found[name], known).to_numpy() for name, known in (("feature", features), ("lang", languages)))
    table = np.full((len(features), len(languages)), 0.5)
    table[row, column] += found["n"].to_numpy()
    return LanguageModel(languages.to_pylist(), dict(zip(features.to_pylist(), range(len(features)))), np.log(table / table.sum(axis=0)))


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the chance of that language among those of the model.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if the model has
    no language. Of equally likely languages the first in alphabetical order is taken. Repeated rows
    give repeated results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.rows, model.scores))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in slices(batches):
            words = letter_words(text_column(batch["text"]))
            number, has_letters = batch.num_rows, np.diff(words.offsets) > 0
            if model.languages and len(words.codes):
                scores = np.array([model.score_word(word) for word in words.vocabulary.to_pylist()])
                documents = words.documents
                totals = np.array([np.bincount(documents, column[words.codes], number) for column in scores.T])
                chances = np.exp(totals - totals.max(axis=0))
                best = totals.argmax(axis=0)
                names = np.where(has_letters, np.array(model.languages)[best], UNKNOWN)
                score = np.where(has_letters, 1 / chances.sum(axis=0), 0.0)
            else:
                names, score = np.full(number, UNKNOWN), np.zeros(number)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(names.tolist(), pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring accuracy: about every fourth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of a folder's labelled documents and predict the language of all."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    predicted = predict_language(documents, fit_language_model(documents.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
