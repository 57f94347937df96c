"""Near duplicates and repeated passages against brute force."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from spendlens.llm import jaccard_join
from spendlens.llm.components import connected_components
from spendlens.llm.jaccard_join import jaccard_components
from spendlens.llm.substring_dedup import without_repeated_words
from spendlens.llm.suffix_dedup import without_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t", "one", "x" * 3000, "ab" * 250 + "q", "z" * 400, "a " * 2000, "a " * 300]


@pytest.fixture(scope="module")
def passages(spark):
    """Documents put together from a dozen passages, and odd ones."""
    chance = random.Random(5)
    parts = [" ".join(chance.choices("ab cd éf x yy".split(), k=chance.randint(45, 150))) for _ in range(12)]
    texts = [" ".join(chance.choices([*parts, "zz q", "\n", f"w{i}"], k=chance.randint(0, 6))) for i in range(120)]
    return spark.createDataFrame(list(enumerate(texts + ODD_TEXTS)), SCHEMA).repartition(5)


def test_repeated_bytes_go_everywhere(passages):
    rows = [(row["doc_id"], (row["text"] or "").encode()) for row in passages.collect()]
    seen = Counter(text[at : at + 400] for _, text in rows for at in range(len(text) - 399))
    expected = set()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        kept = bytes(letter for letter, out in zip(text, gone) if not out)
        expected.add((doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha256(kept).hexdigest()))
    found = without_repeated_bytes(passages).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    assert {tuple(row) for row in found.collect()} == expected


def test_first_document_keeps_repeated_words(passages):
    rows = sorted((row["doc_id"], WORD.findall(row["text"] or "")) for row in passages.collect())
    first = {}
    for doc_id, words in rows:
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), doc_id)
    expected = set()
    for doc_id, words in rows:
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < doc_id:
                gone[at : at + 50] = [True] * 50
        expected.add((doc_id, len(words), sum(gone), " ".join(word for word, out in zip(words, gone) if not out)))
    assert {tuple(row) for row in without_repeated_words(passages).collect()} == expected


def test_cut_text_stays_readable(spark):
    shared = "é" * 300
    rows = [(1, f"a{shared}b", 7), (2, f"c{shared}d", 8)]
    found = without_repeated_bytes(spark.createDataFrame(rows, SCHEMA + ", kept long"), as_text=True)
    assert {(row["doc_id"], row["kept"]) for row in found.collect()} == {(1, "ab"), (2, "cd")}


def components_by_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    root, links = {doc_id: doc_id for doc_id in sets}, Counter()
    holders = defaultdict(list)
    for doc_id, members in sorted(sets.items()):
        overlap = Counter(other for member in members for other in holders[member])
        for other, shared in overlap.items():
            if 100 * shared >= 75 * len(members | sets[other]):
                links.update((doc_id, other))
                low, high = sorted((root[doc_id], root[other]))
                root = {node: low if top == high else top for node, top in root.items()}
        for member in members:
            holders[member].append(doc_id)
    return {(doc_id, len(members), root[doc_id], links[doc_id]) for doc_id, members in sets.items()}


@pytest.mark.parametrize(("block", "group"), [(2_000, 32), (60, 4)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block, group):
    """Also where families are split into blocks and groups are too large to pair."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "PAIRED_GROUP", group)
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    bases = [chance.choices(words, k=size) for size in (3, 20, 60, 100, 60, 20)]
    texts = []
    for number in range(400):
        text = list(chance.choice(bases) if number < 250 else bases[3])
        for _ in range(chance.randint(0, 3)):
            text[chance.randrange(len(text))] = chance.choice(words)
        texts.append(" ".join(text))
    texts += [*ODD_TEXTS, "A", "a"]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5)
    expected = components_by_force(enumerate(texts))
    assert {tuple(row) for row in jaccard_components(frame, count_links=True).collect()} == expected
    if block == 60:
        assert {tuple(row) for row in jaccard_components(frame).collect()} == {row[:3] for row in expected}


def test_thinly_spread_passage_joins_no_family(spark, monkeypatch):
    """Every task sees one or two documents, so none can tell that all of them share a passage."""
    monkeypatch.setattr(jaccard_join, "PAIRED_GROUP", 4)
    passage = " ".join(f"shared{place}" for place in range(40))
    rows = [(number, " ".join(f"own{number}x{place}" for place in range(100)) + " " + passage) for number in range(24)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(12, "doc_id")
    assert jaccard_join.candidate_pairs(documents).where("sure").count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "c d"), (1, "c d"), (None, "z")], SCHEMA)
    found = Counter(tuple(row) for row in jaccard_components(frame).select("doc_id", "component_id").collect())
    assert found == {(None, 1): 1, (1, 1): 3, (None, None): 1}
    found = Counter(tuple(row) for row in jaccard_components(frame, count_links=True).select("doc_id", "n_links").collect())
    assert found == {(None, 1): 1, (1, 1): 3, (None, 0): 1}
    assert without_repeated_words(frame).count() == without_repeated_bytes(frame).count() == 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_components(empty).count() == without_repeated_words(empty).count() == without_repeated_bytes(empty).count() == 0


def test_connected_components_of_a_long_path(spark):
    edges = [(node, node + 1) for node in range(100)] + [(200, 300), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(node, 0) for node in range(1, 101)} | {(300, 200)}
