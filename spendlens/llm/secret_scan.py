"""Secrets in documents: passwords, access keys, long hex strings, and strings that look random to a tokenizer."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import kept_in_worker
from spendlens.llm.words import slices, text_column

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
CHARACTERS_PER_TOKEN = 1.75
"""Strings that need a token for fewer characters than this are taken for random.

Random letters and digits get 1.2 to 1.7 characters into a token of a 50,000-token vocabulary. Words
get 2 and more, in languages that it hardly knows too.
"""
STRETCH = 1000
KNOWN = re.compile(
    r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|(?:md5|sha[0-9]+)[-_=/].*"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9TZ+/_-]+",
    re.IGNORECASE,
)
"""Digests by their length or prefix, UUIDs, and numbers, dates and times: unreadable, but no secrets."""

KINDS = ("assign", "access", "hex", "random")
"""Kinds of secrets, in the order in which spans with the same start are listed."""
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"


def default_ranks() -> str:
    """The rank file of the 50,000-token vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(text: str, tokens: tiktoken.Encoding) -> bool:
    """Whether the tokenizer needs unusually many tokens for a string that is no digest or identifier.

    Long strings are cut into stretches, because the time for one grows faster than its length.
    """
    if KNOWN.fullmatch(text):
        return False
    number = sum(len(tokens.encode_ordinary(text[start : start + STRETCH])) for start in range(0, len(text), STRETCH))
    return len(text) < CHARACTERS_PER_TOKEN * number


def secrets_in(text: str, tokens: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every secret, in order."""
    found = [(match.start(), 0, match.end()) for match in ASSIGNED.finditer(text) if len(match[1]) >= MIN_ASSIGNED]
    found += [(match.start(), 1, match.end()) for match in ACCESS_KEY.finditer(text)]
    found += [(match.start(), 2, match.end()) for match in HEX.finditer(text)]
    found.sort()
    starts, ends = [start for start, _, _ in found], [0, *accumulate((end for _, _, end in found), max)]
    for match in CANDIDATE.finditer(text):
        before = ends[bisect_left(starts, match.end())]
        if before <= match.start() and looks_random(match[0], tokens):
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def scan(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """The secrets of every document."""
    tokens = kept_in_worker(("secret vocabulary", ranks), partial(vocabulary, ranks))
    for batch in slices(batches):
        found = [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secrets_in(text, tokens)]
            for text in text_column(batch["text"]).to_pylist()
        ]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])


def find_secrets(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Find secrets in whole texts: ``doc_id`` and ``secrets``, a list of kind, start and end.

    Places count code points; the end is exclusive. Kinds are ``assign`` (a value of six characters
    or more given to a password, secret, token or API key, with its name), ``access`` (access key
    ids that begin with AKIA), ``hex`` (24 or more hex digits) and ``random``: other strings of 20
    or more letters, digits and signs that the vocabulary in the rank file ``ranks`` cuts into
    unusually many tokens, unless they are digests, UUIDs or numbers. Secrets of different kinds
    may overlap, but a random string is listed only where it touches no other secret.

    Null and empty texts have no secrets. Repeated rows give repeated results, an empty table an
    empty one. Other columns are ignored. Texts may be as long as a row can be.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(scan, ranks=ranks or default_ranks()), SCHEMA)


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in all documents of a folder, with a digest of those found by pattern."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    patterns = F.filter("secrets", lambda secret: secret["kind"] != "random")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda secret: F.concat_ws(":", secret["kind"], secret["start"], secret["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(patterns).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), number("random"),
    )
