"""Web pages in seekable WARC bundles that keep each distinct payload once."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.seekable import FrameReader, FrameWriter, file_system
from spendlens.llm.shared import new_folder, stored
from spendlens.llm.words import slices

FRAME_BYTES = 1 << 20
"""Bytes of records after which a frame is closed; one record is never split."""
NO_ID = np.iinfo(np.int64).min
"""Stands in the index for a missing page id."""
INDEX = np.dtype([("page_id", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("length", "<u4")])
"""The last frame of a bundle: where in which frame each record lies, in ascending order of page_id.

The frame is skipped when a bundle is unpacked, so what comes out is a plain WARC file."""
READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def block(first: str, fields: dict[str, object]) -> bytes:
    """A first line and header fields, closed by an empty line; missing values are left out."""
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn != page_urn(None) else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = refers_to is not None
    http = block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    content = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": page_urn(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(content),
    }
    return block("WARC/1.1", fields) + content + b"\r\n\r\n"


def parsed(content: bytes, start: int = 0) -> tuple[dict[str, object], int]:
    """The record that begins at ``start``, and where the next one begins."""

    def fields(start: int) -> tuple[dict[str, str], int]:
        end = content.index(b"\r\n\r\n", start)
        return dict(line.split(": ", 1) for line in content[start:end].decode().split("\r\n")[1:]), end + 4

    warc, at = fields(start)
    end = at + int(warc["Content-Length"])
    http, at = fields(at)
    whole = warc["WARC-Type"] == "response"
    payload = content[at:end] if whole else None
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if whole and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
    return {
        "page_id": page_of(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": page_of(warc.get("WARC-Refers-To")),
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest,
        "payload": payload,
    }, end + 4


def with_original(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: for a page whose payload a page with a larger id has too, the largest such id.

    Payloads under ``min_bytes`` stay apart. Only repeated digests are joined back, from a stored
    table, so that Spark can split a payload that very many pages share.
    """
    hashed = pages.withColumn("sha1", F.when(F.octet_length("html") >= min_bytes, F.sha1(F.col("html").cast("binary"))))
    groups = hashed.where("sha1 IS NOT NULL").groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    repeated = stored(groups.where("pages > 1").drop("pages"), "payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return hashed.join(repeated, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page to bundles in ``folder`` and return their ``path`` and ``n_records``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the largest ``page_id`` is
    stored whole and the others refer to it. Only bundles of tasks that succeeded are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = file_system(folder)
        store.create_dir(inside, recursive=True)
        name, index, frame, size = f"{uuid4().hex}.warc.zst", [], [], 0
        with store.open_output_stream(f"{inside}/{name}", compression=None) as file:
            frames = FrameWriter(file)
            for batch in slices(batches, "html"):
                for row in batch.to_pylist():
                    content = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                    index.append((NO_ID if row["page_id"] is None else row["page_id"], len(frames.entries), size, len(content)))
                    frame.append(content)
                    size += len(content)
                    if size >= FRAME_BYTES:
                        frames.write(b"".join(frame))
                        frame, size = [], 0
            if frame:
                frames.write(b"".join(frame))
            frames.hide(np.sort(np.array(index, INDEX), order="page_id").tobytes())
            frames.finish()
        if index:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    filled = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return stored(with_original(filled, min_bytes).mapInArrow(write, "path string, n_records long"), "warc")


def read_record(path: str, page_id: int) -> list[dict[str, object]]:
    """The records of one bundle with this page id; only the frames that hold them are unpacked."""
    store, inside = file_system(path)
    with store.open_input_file(inside) as file:
        frames = FrameReader(file)
        index = np.frombuffer(frames.hidden(len(frames) - 1), INDEX)
        return [parsed(frames.read(int(row["frame"])), int(row["offset"]))[0] for row in index[index["page_id"] == page_id]]


def read_warc(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles that :func:`write_warc` lists; payload bytes only if asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, inside = file_system(path)
            with store.open_input_file(inside) as file:
                frames = FrameReader(file)
                for frame in range(len(frames) - 1):
                    content, at, rows = frames.read(frame), 0, []
                    while at < len(content):
                        row, at = parsed(content, at)
                        rows.append(row if payloads else row | {"payload": None})
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return bundles.repartitionByRange(max(1, bundles.count()), "path").mapInArrow(read, READ)


RECORDS = pa.schema(
    [(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, READ.split(", "))]
)


def warc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and list the records found in the archives.

    A null page counts as an empty payload. Pages without an id never stand for others. If rows
    share the largest id of a payload, each of them is stored whole. An empty table gives no
    bundles and an empty result.
    """
    bundles = write_warc(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "warc"))
    return read_warc(bundles, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
