"""Operators that judge or encode each document by itself."""

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from spendlens.llm.bpe import bpe_round_trip, decoded, default_tokenizer, encoded
from spendlens.llm import decontamination
from spendlens.llm.decontamination import contamination, without_contaminated, without_passages
from spendlens.llm.language_id import fit_language_model, held_out, predict_language
from spendlens.llm.quality_rules import kept_by_rules, quality_rules
from spendlens.llm.shared import new_folder
from spendlens.llm.token_counts import PieceCounter, piece_vocabulary, token_counts
from spendlens.llm.token_files import read_document, token_file_digests, write_token_files

SCHEMA = "doc_id long, text string"
LETTERS = "aaabbehitnrs  \n\t'<|>1290Ġé日🙂-=_\x1c\xa0%#"


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(1)
    odd = [None, "", " ", "a<|endoftext|>b <|endoftext|>", "x" * 5000, " " * 400, "=-" * 300, "a b c\na b c\n" * 40, "A\n\na\na\n \n \n"]
    return odd + ["".join(chance.choices(LETTERS, k=chance.randint(0, 300))) for _ in range(400)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_quality_figures(documents, texts):
    found = {row["doc_id"]: row for row in quality_rules(documents).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + step for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = found[doc_id]
        assert tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_verdict(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [(1, plain), (2, f"{plain} #$%&*|<"), (3, "word " * 49), (4, f"{plain}\n" * 2), (None, plain)]
    kept = kept_by_rules(spark.createDataFrame(rows, SCHEMA))
    assert {row["doc_id"] for row in kept.collect()} == {1, None}


def test_repeated_passage_alone_rejects(spark):
    """A passage of 60 words stands twice among 340; a short text ends with the line that it begins with."""
    words = [f"word{i}" for i in range(280)]
    twice = " ".join([*words[:60], *words[60:], *words[:60]])
    header = " ".join(words[:14])
    framed = "\n".join([header, " ".join(words[14:60]), header])
    found = {row["doc_id"]: row for row in quality_rules(spark.createDataFrame([(1, twice), (2, framed), (3, " ".join(words))], SCHEMA)).collect()}
    assert not any(row["base_failed"] for row in found.values())
    assert found[1]["n_symbols"] == found[1]["dup_line_chars"] == 0
    assert {doc_id: row["kept"] for doc_id, row in found.items()} == {1: False, 2: True, 3: True}


def test_encoding_equals_the_library(documents, texts, library):
    filled = [text or "" for text in texts]
    ids = [part.ids for part in library.encode_batch(filled, add_special_tokens=False)]
    digest = lambda text: sha256(text.encode()).hexdigest()
    expected = {
        (doc_id, len(part), digest(",".join(map(str, part))), digest(library.decode(part, skip_special_tokens=False)))
        for doc_id, part in enumerate(ids)
    }
    assert {tuple(row) for row in bpe_round_trip(documents, default_tokenizer()).collect()} == expected
    columns = documents.withColumn("ids", encoded(documents["text"], default_tokenizer()))
    columns = columns.withColumn("again", decoded(columns["ids"], default_tokenizer()))
    assert all(row["ids"] == ids[row["doc_id"]] and row["again"] == filled[row["doc_id"]] for row in columns.collect())


def test_token_files(spark, documents, texts, library):
    files = write_token_files(documents, new_folder(spark, "test"), default_tokenizer(), 2)
    start, expected = 0, set()
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(row) for row in token_file_digests(files).collect()} == expected
    found = [ids for row in files.collect() for ids in read_document(row["path"], 3)]
    assert [ids.tolist() for ids in found] == [[*library.encode(texts[3], add_special_tokens=False).ids, 2]]


@pytest.mark.parametrize("has_bytes", [True, False])
def test_piece_counts_equal_the_library(texts, has_bytes):
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("▁ab", -4.0), ("ba", -2.0), ("aba", -3.0), ("éa", -2.0)]
    if has_bytes:
        pieces = piece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = [("<unk>", min(score for _, score in pieces)), *pieces]
    library = Tokenizer(models.Unigram(known, unk_id=0, byte_fallback=has_bytes))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = PieceCounter(pieces)
    for text in texts:
        assert counter.count_text(text or "")[0] == len(library.encode(text or "", add_special_tokens=False).ids)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


@pytest.mark.parametrize("with_short_items", [True, False])
def test_contamination(spark, with_short_items):
    chance = random.Random(3)
    make = lambda size: " ".join(chance.choices(["a", "B!"], k=size))
    items = [(number, make(chance.randint(14, 40))) for number in range(5)] + [(9, None), (10, " ?"), (None, make(20)), (1, make(15))]
    items += [(7, make(9)), (8, make(6))] if with_short_items else []
    rows = [(number, make(chance.randint(0, 60))) for number in range(300)] + [(1000, None), (1001, "")]
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 12)) if words and item_id is not None else ():
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item_id))
    expected = set()
    for doc_id, text in rows:
        words, hit, names = words_of(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    names |= windows[tuple(words[at : at + size])]
                    hit |= set(range(at, at + size))
        digest = sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.add((doc_id, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)))
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(row) for row in contamination(documents, benchmark).collect()} == expected
    clean = {row["doc_id"] for row in without_contaminated(documents, benchmark).collect()}
    assert clean == {row[0] for row in expected if not row[-1]}


def test_passages_are_cut_from_long_documents(spark):
    """Also where a document is long enough to count as clean."""
    item = " ".join(f"Item{i}" for i in range(15))
    before, after = " ".join(f"é{i}" for i in range(200)), " ".join(f"w{i}" for i in range(200))
    rows = [(1, f"{before}: {item.upper()}! {after}"), (2, f"{item}. {item}"), (3, before), (4, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {row["doc_id"]: row for row in without_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    start = len(before) + 2
    assert [tuple(span) for span in found[1]["spans"]] == [(start, start + len(item))]
    assert {doc_id: (row["kept"], row["contaminated"]) for doc_id, row in found.items()} == {
        1: (f"{before}: ! {after}", False),
        2: ("", True),
        3: (before, False),
        4: (None, False),
    }


def test_benchmark_of_several_automata(spark, monkeypatch):
    """One document has passages of items that lie in different automata."""
    items = [(number, " ".join(f"i{number}w{i}" for i in range(14))) for number in range(12)]
    rows = [(1, " and ".join(text for _, text in items)), (2, items[3][1]), (3, "nothing of it")]
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    whole = {tuple(row) for row in contamination(documents, benchmark).collect()}
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 200)
    assert len(decontamination.passage_automata(benchmark, 13)) > 3
    assert {tuple(row) for row in contamination(documents, benchmark).collect()} == whole
    assert {row[:4] for row in whole} == {(1, 12 * 14 + 11, 12 * 14, 12), (2, 14, 14, 1), (3, 3, 0, 0)}


def test_language_of_held_out_documents(spark):
    """Made-up languages: each has letters of its own and some that all share."""
    chance = random.Random(4)
    own = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = []
    for number in range(300):
        language = chance.choice(list(own))
        words = ("".join(chance.choices(own[language] * 3 + "xyz", k=chance.randint(2, 6))) for _ in range(30))
        rows.append((number, " ".join(words), language))
    documents = spark.createDataFrame(rows, SCHEMA + ", lang string")
    predicted = predict_language(documents, fit_language_model(documents.where(~held_out())))
    right = [row["lang"] == row["lang_pred"] for row in documents.join(predicted, "doc_id").where(held_out()).collect()]
    assert len(right) > 40 and sum(right) > 0.95 * len(right)
    odd = spark.createDataFrame([(1, None), (2, "12 ?!"), (3, "")], SCHEMA)
    model = fit_language_model(documents)
    assert {tuple(row) for row in predict_language(odd, model).collect()} == {(number, "und", 0.0) for number in (1, 2, 3)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    frames = [quality_rules(empty), bpe_round_trip(empty, default_tokenizer()), contamination(empty, items), predict_language(empty, model)]
    frames += [token_counts(empty, pieces), token_file_digests(write_token_files(empty, new_folder(spark, "test"), default_tokenizer(), 2))]
    assert [frame.count() for frame in frames] == [0] * len(frames)


def test_scores_are_log_probabilities():
    assert PieceCounter([("▁a", math.log(0.5)), ("a", -9.0)]).count_text("a a") == (2, pytest.approx(math.log(0.25)))


def test_small_languages_keep_their_words(spark):
    """Two made-up languages, one with a single document among thousands."""
    large = [(f"lor{place} ips{place} dol{place}", "aa") for place in range(3000)]
    model = fit_language_model(spark.createDataFrame([*large, ("quux zorg", "bb")], "text string, lang string"), sample=100)
    assert model.languages == ["aa", "bb"] and " quux " in model.rows
    found = predict_language(spark.createDataFrame([(1, "zorg"), (2, "quuxx"), (3, "lor77")], "doc_id long, text string"), model)
    assert {row.doc_id: row.lang_pred for row in found.collect()} == {1: "bb", 2: "bb", 3: "aa"}
