"""The corpus pipeline over a small folder of tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm.shared import stored


def test_stages(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = {row["doc_id"] for row in documents.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, documents, sf001), "test")
        assert left.columns == documents.columns
        found = {row["doc_id"] for row in left.collect()}
        assert found and found <= kept
        kept, documents = found, left
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.columns == ["doc_id", "token_ids"] and tokens.count() > 0


def test_what_is_left(spark, tmp_path):
    """One document for each reason to go, two that stay whole, and two that are cut. Columns of any name survive."""

    def words(name, count):
        return " ".join(f"{name}{place}" for place in range(count))

    item, passage = words("question", 20), words("shared", 60)
    rows = [
        (1, words("plain", 80)),
        (2, words("short", 10)),
        (3, words("copied", 100)),
        (4, words("copied", 100) + " end"),
        (5, f"{words('leak', 60)} {item}"),
        (6, f"{words('long', 600)} {item} tail"),
        (7, f"{words('left', 200)} {passage} x"),
        (8, f"{words('right', 200)} {passage} y"),
        (9, None),
        (10, ""),
    ]
    names = ["kept", "n_bytes", "n_removed", "spans", "contaminated", "passage_doc", "passage_ranges", "others"]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    documents = documents.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stored(stage(spark, documents, str(tmp_path)), "test")
    left = {row["doc_id"]: row for row in documents.collect()}
    texts = dict(rows)
    assert sorted(left) == [1, 3, 6, 7, 8]
    assert all(left[number]["text"] == texts[number] for number in (1, 3))
    assert left[6]["text"] == texts[6].replace(item, "")
    for number in (7, 8):
        assert "shared30" not in left[number]["text"] and left[number]["text"].startswith(texts[number][:1000])
    for number, row in left.items():
        assert row["n_chars"] == len(row["text"]) and all(row[name] == f"{name}{number}" for name in names)
