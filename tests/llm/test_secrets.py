"""Secrets in documents. Every password, key and token here is made up for the tests."""

import re
from hashlib import sha256

import numpy as np

from spendlens.llm.secret_scan import default_ranks, find_secrets, looks_random, secret_scan_job, vocabulary

SCHEMA = "doc_id long, text string"
NAMES = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
PATTERNS = {
    "assign": (NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda match: len(match[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def by_patterns(text: str) -> list[tuple[int, int, str, int]]:
    found = [
        (match.start(), place, kind, match.end())
        for place, (kind, (pattern, good)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text)
        if good(match)
    ]
    return sorted(found)


def spans(spark, *texts):
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    return [[(secret.kind, text[secret.start : secret.end]) for secret in row.secrets] for row, text in zip(rows, [text or "" for text in texts])]


def test_patterns_over_a_table(spark, sf001, tmp_path):
    parts = ["token", "PassWord", "api_key", "toKen", "=", ": ", '"', "AKIA", "ABCD1234", "0123456789abcdef", " ", "é", "secret", "😀", "x.y"]
    random = np.random.default_rng(5)
    made = [(place, "".join(random.choice(parts, 40))) for place in range(300)]
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = [*made, *((row.doc_id + 1000, row.text) for row in documents)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(rows)
    for row in secret_scan_job(spark, str(tmp_path)).collect():
        want = by_patterns(texts[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(kind == name for _, _, name, _ in want) for kind in PATTERNS]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in want]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span and not span.startswith("random")] == listed


def test_random_strings(spark):
    key, words = "q7XvT2mZ9pLw4RkB8sYc", "internationalization_of_documents"
    assert spans(spark, f"see {key} and {words}", f"token = {key}") == [[("random", key)], [("assign", f"token = {key}")]]


def test_words_digests_and_identifiers_are_no_random_strings():
    tokens = vocabulary(default_ranks())
    known = ["d41d8cd98f00b204e9800998ecf8427e", "sha256-47DEQpj8HBSa-/TImW-5JCeuQeRkm5NMpJWZG3hSuFU=", "123e4567-e89b-12d3-a456-426614174000"]
    known += ["2024-05-17T12-30-59Z", "4111-1111-1111-1111-1111", "D41D8CD98F00B204E9800998ECF8427E"]
    words = ["Geschwindigkeitsbegrenzung", "Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "electroencefalografista"]
    words += ["/usr/share/python/site-packages/numpy", "spark_sql_shuffle_partitions", "desproporcionadamente"]
    assert not any(looks_random(text, tokens) for text in known + words)


def test_held_out_random_strings():
    tokens, random = vocabulary(default_ranks()), np.random.default_rng(6)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    assert np.mean([looks_random("".join(random.choice(letters, 32)), tokens) for _ in range(2000)]) > 0.97


def test_odd_texts(spark):
    long = "ab" * 400_000 + " secret: abcdef"
    got = spans(spark, None, "", "token: abc", "token: api_key=abcdef", long)
    assert got[:4] == [[], [], [], [("assign", "token: api_key=abcdef")]] and ("assign", "secret: abcdef") in got[4]


def test_other_columns_and_empty_table(spark):
    table = spark.createDataFrame([(None, "x"), (1, None), (1, None)], SCHEMA).selectExpr("*", "1 AS secrets")
    assert find_secrets(table).count() == 3 and find_secrets(table.limit(0)).count() == 0
