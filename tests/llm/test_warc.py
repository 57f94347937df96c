"""Pages written to WARC bundles and read back."""

import zstandard

from spendlens.llm.seekable import file_system
from spendlens.llm.shared import new_folder
from spendlens.llm.warc import parsed, payload_digest, read_record, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, path int"


def test_round_trip(spark):
    """Made-up pages: a payload with empty lines, shared by three, and odd rows."""
    body = "<a>\r\n\r\né"
    rows = [(1, "http://a/ b", body, 0), (2, "http://a/\n", body, 0), (3, None, body, 0), (4, "x", "", 0), (5, "x", None, 0), (6, "x", "own", 0), (None, "x", "own", 0)]
    bundles = write_warc(spark.createDataFrame(rows, SCHEMA).repartition(3), new_folder(spark, "test"))
    found = {row["page_id"]: row for row in read_warc(bundles).collect()}
    assert {number: (row["record_type"], row["refers_to"]) for number, row in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None), None: ("revisit", 6),
    }
    for number, _, html, _ in rows:
        payload = (html or "").encode()
        row = found[number]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), payload_digest(payload))
        assert row["payload"] is None if row["record_type"] == "revisit" else bytes(row["payload"]) == payload
    records = [record for row in bundles.collect() for record in read_record(row["path"], 3)]
    assert [record["payload"] for record in records] == [body.encode()]


def test_unpacked_bundle_ends_with_its_last_record(spark):
    rows = [(number, "x", f"page {number}", 0) for number in range(50)]
    found = []
    for bundle in write_warc(spark.createDataFrame(rows, SCHEMA).repartition(2), new_folder(spark, "test")).collect():
        store, inside = file_system(bundle["path"])
        with store.open_input_file(inside) as file:
            content, at = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read(), 0
        while at < len(content):
            record, at = parsed(content, at)
            found.append(record["page_id"])
        assert at == len(content)
    assert sorted(found) == list(range(50))


def test_small_payloads_stay_apart(spark):
    rows = [(1, "x", "ab", 0), (2, "x", "ab", 0), (3, "x", "abc", 0), (4, "x", "abc", 0)]
    found = read_warc(write_warc(spark.createDataFrame(rows, SCHEMA), new_folder(spark, "test"), min_bytes=3))
    assert {(row["page_id"], row["refers_to"]) for row in found.collect()} == {(1, None), (2, None), (3, 4), (4, None)}


def test_empty_table(spark):
    assert read_warc(write_warc(spark.createDataFrame([], SCHEMA), new_folder(spark, "test"))).count() == 0
