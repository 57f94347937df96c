"""Token ids of a corpus in binary files from which single documents can be read."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.bpe import Encoder, default_tokenizer
from spendlens.llm.seekable import FrameReader, FrameWriter, file_system
from spendlens.llm.shared import kept_in_worker, new_folder, stored
from spendlens.llm.words import slices, text_column

FRAME_TOKENS = 1 << 18
"""Tokens after which a frame is closed; one document is never split."""
NO_ID = np.iinfo(np.int64).min
"""Stands in the files for a missing document id."""
INDEX = np.dtype([("first_doc", "<i8"), ("last_doc", "<i8"), ("documents", "<i8"), ("tokens", "<i8")])
"""The last frame of a file: what each of the frames before it holds."""


def packed_frame(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A frame: number of documents, their ids and token counts as 64-bit integers, then all tokens as 32-bit integers."""
    return b"".join([np.int64(len(doc_ids)).tobytes(), doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), ids.astype("<u4").tobytes()])


def frame_documents(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a frame with their tokens."""
    number = int(np.frombuffer(content, "<i8", 1)[0])
    doc_ids, counts = np.frombuffer(content, "<i8", 2 * number, 8).reshape(2, number)
    yield from zip(doc_ids.tolist(), np.split(np.frombuffer(content, "<u4", offset=8 + 16 * number), np.cumsum(counts)[:-1]))


def library_encoder(path: str) -> Encoder:
    """The tokenizers library behind a memory of words, one for each Python worker.

    The library gives a text the ids of its words in a row, so each distinct word is encoded once.
    """

    def make() -> Encoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        encode = lambda words: zip(words, (x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)))
        return Encoder(encode, {token.content: number for number, token in library.get_added_tokens_decoder().items()})

    return kept_in_worker(("library", path), make)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending order of ``doc_id``.

    Each task writes one file of a range of ids. A file is listed in the result only if its task
    succeeded, so files of lost or repeated tasks are never read. Returns one row for each file:
    ``path``, ``first_doc`` and ``n_tokens``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        store, inside = file_system(folder)
        store.create_dir(inside, recursive=True)
        name, index = f"{uuid4().hex}.tokens.zst", []
        with store.open_output_stream(f"{inside}/{name}", compression=None) as file:
            frames = FrameWriter(file)
            for batch in slices(batches):
                doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
                ids = encoder.ids(text_column(batch["text"]).to_pylist())
                counts = np.array([len(part) + 1 for part in ids])
                ends = np.cumsum(counts)
                end = np.array([end_id], "<u4")
                tokens = np.concatenate([part for document in ids for part in (document, end)])
                start = 0
                while start < len(doc_ids):
                    done = int(ends[start - 1]) if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, done + FRAME_TOKENS, side="right")))
                    frames.write(packed_frame(doc_ids[start:stop], counts[start:stop], tokens[done : ends[stop - 1]]))
                    index.append((doc_ids[start], doc_ids[stop - 1], stop - start, ends[stop - 1] - done))
                    start = stop
            table = np.array(index, INDEX)
            frames.write(table.tobytes())
            frames.finish()
        if index:
            yield pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{name}"], "first_doc": [int(table["first_doc"][0])], "n_tokens": [int(table["tokens"].sum())]}
            )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_doc long, n_tokens long"), "token-files")


def read_document(path: str, doc_id: int) -> list[np.ndarray]:
    """Tokens of the documents of one file with this id; only the frames that can hold it are unpacked."""
    store, inside = file_system(path)
    with store.open_input_file(inside) as file:
        frames = FrameReader(file)
        index = np.frombuffer(frames.read(len(frames) - 1), INDEX)
        found = np.flatnonzero((index["first_doc"] <= doc_id) & (doc_id <= index["last_doc"]))
        return [ids for frame in found for name, ids in frame_documents(frames.read(frame)) if name == doc_id]


def token_file_digests(files: DataFrame) -> DataFrame:
    """Read token files back: for each document its place in the corpus, token count and checksum.

    ``files`` is the list that :func:`write_token_files` returns, one row for each file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, inside = file_system(row["path"])
            start = row["start"]
            with store.open_input_file(inside) as file:
                frames = FrameReader(file)
                for frame in range(len(frames) - 1):
                    rows = []
                    for doc_id, ids in frame_documents(frames.read(frame)):
                        rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids)))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    one_each = starts.repartitionByRange(max(1, files.count()), "start")
    return one_each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of a folder as token files, each ended by id 2, and read them back.

    Null counts as the empty text, which has only its end id. A missing id comes first, and rows
    that share an id follow each other. An empty table gives no files and an empty result.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return token_file_digests(write_token_files(documents, new_folder(spark, "tokens"), default_tokenizer(), 2))
