"""Byte-pair encoding and decoding of whole documents with a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import kept_in_worker
from spendlens.llm.words import pieces, slices, text_column

WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
"""How byte-level tokenizers cut text into words before any merge."""
LATIN = re.compile(r"[\t-\r\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]*")
LATIN_WORD = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+|[0-9]+|[^\sA-Za-z0-9\xc0-\xd6\xd8-\xf6\xf8-\xff]+)"
    r"|\s+(?!\S)|\s+"
)
"""The same cut for texts that match ``LATIN``, whose letters can be listed; it takes less than half the time."""

KEPT_WORDS = 300_000
"""Words after which a Python worker forgets those that it has not met since the last time it forgot some."""
KEPT_PAIRS = 300_000
"""Pairs of tokens whose check a task remembers."""


def cut_words(text: str) -> list[str]:
    """The words of a text; joined they are the text."""
    return (LATIN_WORD if LATIN.fullmatch(text) else WORD).findall(text)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(0x100 + place): byte for place, byte in enumerate(others)}


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer file, with the encoder over them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, letters = content["model"], byte_letters()
        if model["type"] != "BPE" or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        spelled = {name: bytes(letters[letter] for letter in name) for name in model["vocab"] if name not in self.special}
        self.ids = {spelled[name]: number for name, number in model["vocab"].items() if name in spelled}
        self.spelling = {number: name for name, number in self.ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[spelled[left]], self.ids[spelled[right]]
            self.rank[pair] = rank
            self.halves.setdefault(self.ids[spelled[left] + spelled[right]], (*pair, rank))
        self.longest = max(map(len, self.ids))
        self.stable: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}

    def stays_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether merging leaves a border between two neighbouring tokens.

        Undo the merges inside both tokens, latest first. The border falls if the two pieces beside
        it could have merged before the undone merge took one of them away. ``limit`` is twice that
        merge's rank, and one more on the right side, where an equal merge further left comes first.
        """
        while True:
            if 2 * self.rank.get((left, right), float("inf")) < limit:
                return False
            of_left, of_right = self.halves.get(left), self.halves.get(right)
            if of_right and (not of_left or of_right[2] >= of_left[2]):
                right, limit = of_right[0], min(limit, 2 * of_right[2] + 1)
            elif of_left:
                left, limit = of_left[1], min(limit, 2 * of_left[2])
            else:
                return True

    def follows(self, left: int | None, token: int) -> bool:
        """Whether ``token`` can be the last token after ``left`` (None: at the start of a word)."""
        if token not in self.whole:
            left_half, right_half, rank = self.halves.get(token, (None, None, None))
            self.whole[token] = rank is None or (
                self.follows(None, left_half) and self.follows(None, right_half) and self.stays_apart(left_half, right_half, 2 * rank)
            )
        if left is None or not self.whole[token]:
            return self.whole[token]
        pair = left, token
        if pair not in self.stable:
            if len(self.stable) > KEPT_PAIRS:
                self.stable.clear()
            self.stable[pair] = self.stays_apart(left, token)
        return self.stable[pair]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Tokens of distinct words, by a depth-first walk over the trie of their bytes.

        In sorted order each word shares its beginning with the one before, so ``last`` holds the
        path from the root: the last token of every prefix's encoding. Only the part that a word
        does not share is worked out. The tokens are then read off from the end.
        """
        last: list[int | None] = [None]
        before = b""
        for name, word in sorted((word.encode("utf-8", "surrogatepass"), word) for word in words):
            shared = len(os.path.commonprefix([before, name]))
            del last[shared + 1 :]
            for end in range(shared + 1, len(name) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = self.ids.get(name[start:end])
                    if token is not None and self.follows(last[start], token):
                        last.append(token)
                        break
            before, end, tokens = name, len(name), []
            while end:
                tokens.append(last[end])
                end -= len(self.spelling[last[end]])
            yield word, tokens[::-1]


class Encoder:
    """Encodes texts word by word and remembers the words that it has met."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[tuple[str, list[int]]]], special: dict[str, int]):
        """``encode_words`` gives distinct words with their ids; ``special`` are texts with an id of their own."""
        self.encode_words, self.special = encode_words, special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.special_ids = {name: np.array([number], "<u4").tobytes() for name, number in special.items()}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = []
        for text in texts:
            parts = self.cut.split(text) if self.special else [text]
            cut.append([word for part in parts for word in ([part] if part in self.special else cut_words(part))])
        if len(self.known) > KEPT_WORDS:
            self.earlier, self.known = self.known, {}
        self.known |= self.special_ids
        fresh = set().union(*cut).difference(self.known)
        again = fresh.intersection(self.earlier)
        self.known |= {word: self.earlier[word] for word in again}
        fresh -= again
        self.known |= {word: np.array(tokens, "<u4").tobytes() for word, tokens in self.encode_words(list(fresh))}
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in cut]


def trie_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for each Python worker."""

    def make() -> Encoder:
        pairs = BytePairs(path)
        return Encoder(pairs.encode_words, pairs.special)

    return kept_in_worker(("trie", path), make)


def spellings(path: str) -> dict[int, bytes]:
    """The bytes that each token id of a tokenizer file stands for, special tokens included."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()
    special = {token["id"]: token["content"].encode() for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    return {number: bytes(letters[letter] for letter in name) for name, number in vocabulary if number not in special} | special


def text_of(ids: np.ndarray, spelling: dict[int, bytes]) -> str:
    """The text of token ids; ids that are not in the vocabulary give nothing."""
    return b"".join([spelling.get(number, b"") for number in ids.tolist()]).decode("utf-8", "replace")


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column; null gives none. ``tokenizer`` is the path of the file on every executor."""

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = trie_encoder(tokenizer)
        for column in map(text_column, columns):
            ids = [part for start, length in pieces(column) for part in encoder.ids(column.slice(start, length).to_pylist())]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32))

    return encode(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; null gives the empty text."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = spellings(tokenizer)
        for column in columns:
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            yield pa.array((text_of(values[start:end], spelling) for start, end in zip(offsets[:-1], offsets[1:])), pa.string())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null counts as the empty text, which
    has no tokens. Repeated rows give repeated results, an empty table an empty result.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spelling = trie_encoder(tokenizer), kept_in_worker(("spelling", tokenizer), lambda: spellings(tokenizer))
        decimals = {number: str(number).encode() for number in spelling}
        for batch in slices(batches):
            ids = encoder.ids(text_column(batch["text"]).to_pylist())
            listed = (b",".join(map(decimals.__getitem__, part.tolist())) for part in ids)
            texts = (text_of(part, spelling).encode() for part in ids)
            columns = [list(map(len, ids)), *([sha256(content).hexdigest() for content in part] for part in (listed, texts))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(columns[0], pa.int64()), *(pa.array(x, pa.string()) for x in columns[1:])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents of a folder."""
    return bpe_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
