"""A training corpus in five stages: filter, deduplicate twice, decontaminate, tokenise.

Each stage takes (spark, documents, folder of the tables) and returns what is left. The last one
returns token ids; the others return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import default_tokenizer, encoded
from spendlens.llm.decontamination import without_passages
from spendlens.llm.jaccard_join import jaccard_components
from spendlens.llm.quality_rules import kept_by_rules
from spendlens.llm.shared import stored
from spendlens.llm.suffix_dedup import without_repeated_bytes


def filter_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return kept_by_rules(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal ones, and documents without an id."""
    components = jaccard_components(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(components, "doc_id", "left_anti")


def packed(documents: DataFrame) -> DataFrame:
    """Id, text and everything else in one column, so that no other name can clash with an operator's own."""
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    return documents.select("doc_id", "text", F.struct(*others).alias("others"))


def with_kept_text(cut: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` with the text that was kept, and its length where they have one."""
    now = {"text": F.col("kept")}
    if "n_chars" in documents.columns:
        now["n_chars"] = F.length("kept").cast(documents.schema["n_chars"].dataType)
    return cut.select(*(now.get(name, F.col(f"others.`{name}`")).alias(name) for name in documents.columns))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut every passage of 400 bytes that the corpus has more than once, and drop documents left without a word.

    Texts without such passages stay as they are.
    """
    cut = without_repeated_bytes(packed(documents), as_text=True)
    return with_kept_text(cut, documents).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def decontaminate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which passages of the benchmark items make up a twentieth or more, and cut such passages from the others."""
    cut = without_passages(packed(documents), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return with_kept_text(cut.where("NOT contaminated"), documents)


def tokenise(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Byte-pair token ids of every document."""
    return documents.select("doc_id", encoded(F.col("text"), default_tokenizer()).alias("token_ids"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one leaves."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
