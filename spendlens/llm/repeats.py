"""Repeated passages of a corpus, found without comparing documents pairwise.

A passage is a run of a fixed number of letters (words or bytes). Each possible start of a passage is
assigned an anchor inside it that depends on the passage alone, so equal passages have equal anchors
at equal distances. First only the anchors' keys are counted over the corpus. Then the passages around
keys found more than once are compared, by hashes, where their key's rows meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.shared import stored
from spendlens.llm.words import slices, text_column

PLACE_BITS = 28
"""Bits of an anchor's place among the letters handled at once; the other bits rank its value."""
NO_ID = np.iinfo(np.int64).min


@dataclass
class Stretches:
    """Runs of passage starts that share an anchor, in texts laid end to end."""

    key: np.ndarray
    """What identifies the anchor: a hash of letters that all these passages hold."""
    document: np.ndarray
    first: np.ndarray
    """First start, counted from the first letter of all texts."""
    last: np.ndarray


@dataclass
class Passages:
    """How texts are read: what a letter is, where anchors lie, and how passages are compared."""

    length: int
    """Letters in a passage."""
    stretches: Callable[[pa.Array], tuple[Stretches, np.ndarray, object]]
    """From texts: their stretches, the places where texts begin (and the end), and their letters."""
    content: Callable[[object, int, int], bytes]
    """What has to be sent so that the passages from a first to a last start can be compared."""
    hashes: Callable[[pa.Array, np.ndarray], np.ndarray]
    """A hash for each passage of many such contents; their numbers of passages are given."""
    first_stays: bool
    """Whether a passage stays in the document with the smallest id, or goes everywhere."""
    slice_bytes: int
    """Text handled at once inside a task, unless a single document is longer."""


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each place with room for it, the smallest of ``width`` values from there on."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count])


def anchored(values: np.ndarray, keys: np.ndarray, ends: np.ndarray, length: int, nearest: int, farthest: int) -> Stretches:
    """Assign every passage the place of the smallest value between two distances from its start.

    Of equal values the leftmost wins. ``ends`` are the borders of the texts; no passage crosses one.
    """
    if len(values) >= 1 << PLACE_BITS:
        raise ValueError(f"a text of {len(values)} letters is too long")
    low = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    best = smallest_ahead(ranked[nearest:], farthest - nearest + 1)
    sizes = np.diff(ends)
    room = np.repeat(ends[1:], sizes) - np.arange(len(values)) >= length
    starts = np.flatnonzero(room)
    places = (best[starts] & low).astype(np.int64)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
    return Stretches(keys[places[heads]].view(np.int64), np.searchsorted(ends, starts[heads], side="right") - 1, starts[heads], starts[tails])


def settled(names: np.ndarray, docs: np.ndarray, versions: np.ndarray, first_stays: bool) -> tuple[np.ndarray, np.ndarray, list]:
    """Which of a task's contents have to be sent on, which are known to go, and where else those sent occur.

    Of equal contents, given by equal names, one speaks for all: the first of the smallest document.
    The others go for certain. Where the first document keeps a passage, its own further copies wait
    for the same answer instead. So a passage that very many documents share, or that one document
    repeats over and over, reaches the comparison once from each batch.
    """
    order = np.lexsort((versions, docs, names))
    name, doc, version = names[order], docs[order], versions[order]
    opens = np.append(True, name[1:] != name[:-1])[: len(order)]
    group = np.cumsum(opens) - 1
    sent, goes, again = np.zeros(len(order), bool), np.zeros(len(order), bool), [order[:0]] * len(order)
    if not first_stays:
        sent[order[opens]] = True
        goes[order] = np.bincount(group)[group] > 1
        return sent, goes, again
    goes[order] = doc > doc[opens][group]
    opens[1:] |= version[1:] != version[:-1]
    heads = np.flatnonzero(opens & ~goes[order])
    sent[order[heads]] = True
    ends = np.append(np.flatnonzero(opens | goes[order]), len(order))
    for head, end in zip(heads.tolist(), ends[np.searchsorted(ends, heads, side="right")].tolist()):
        if end > head + 1:
            again[order[head]] = order[head + 1 : end]
    return sent, goes, again


def repeated_ranges(rows: DataFrame, passages: Passages) -> DataFrame:
    """For each row with repeated passages (``doc``, ``version``), the ranges of letters that they cover.

    ``rows`` has ``text`` and, to tell rows apart, ``doc`` and ``version``. The ranges are an array of
    ``first`` and ``end``; they can overlap.
    """

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=passages.slice_bytes):
            found, _, _ = passages.stretches(text_column(batch["text"]))
            pairs, counts = np.unique(np.stack([found.document, found.key]), axis=1, return_counts=True) if len(found.key) else (np.zeros((2, 0), np.int64), [])
            of = [batch[name].take(pa.array(pairs[0])) for name in ("doc", "version")]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), *of, pa.array(counts, pa.int64())], ["key", "doc", "version", "n"])

    keys = stored(rows.mapInArrow(list_keys, "key long, doc long, version long, n long"), "passage-keys")
    is_shared = F.min("doc") < F.max("doc") if passages.first_stays else F.sum("n") > 1
    shared = stored(keys.groupBy("key").agg(is_shared.alias("shared")).where("shared").select("key"), "shared-keys")
    wanted = keys.join(shared, "key", "left_semi").groupBy("doc", "version").agg(F.collect_set("key").alias("keys"))

    def list_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=passages.slice_bytes):
            found, ends, letters = passages.stretches(text_column(batch["text"]))
            asked = batch["keys"]
            asked_of = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
            asked_keys = asked.flatten().to_numpy()
            pair = np.dtype([("document", "<i8"), ("key", "<i8")])
            both = [np.empty(len(x), pair) for x in (asked_keys, found.key)]
            both[0]["document"], both[0]["key"], both[1]["document"], both[1]["key"] = asked_of, asked_keys, found.document, found.key
            chosen = np.flatnonzero(np.isin(both[1], both[0]))
            for part in np.array_split(chosen, len(chosen) // 20_000 + 1):
                doc, version = (batch[name].to_numpy()[found.document[part]] for name in ("doc", "version"))
                first, last = found.first[part], found.last[part]
                content = [passages.content(letters, *ends_) for ends_ in zip(first.tolist(), last.tolist())]
                name = np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content))
                sent, goes, again = settled(name, doc, version, passages.first_stays)
                place, n = first - ends[found.document[part]], last - first + 1
                kept = [content[at] if send else None for at, send in enumerate(sent.tolist())]
                columns = [np.where(sent, found.key[part], version), doc, version, place, n]
                further = [place[others].tolist() for others in again]
                columns = [*map(pa.array, columns), pa.array(goes & sent), pa.array(further, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
                names = ["key", "doc", "version", "first", "n", "twice", "further", "content"]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(sent | goes))

    contents = rows.join(wanted, ["doc", "version"]).mapInArrow(
        list_contents, "key long, doc long, version long, first long, n long, twice boolean, further array<long>, content binary"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of key and document. Only the open key's distinct passages are carried along.

        Rows without content are settled and pass through.
        """
        names = ("key", "doc", "version", "place", "hash")
        carried = {name: np.zeros(0, np.uint64 if name == "hash" else np.int64) for name in names}
        for batch in (part for batch in batches for part in (batch.slice(at, 5_000) for at in range(0, batch.num_rows, 5_000))):
            gone = batch.filter(pc.is_null(batch["content"]))
            end = pc.add(pc.add(gone["first"], gone["n"]), passages.length - 1)
            yield pa.RecordBatch.from_arrays([gone["doc"], gone["version"], gone["first"], end], ["doc", "version", "first", "end"])
            batch = batch.filter(pc.is_valid(batch["content"]))
            if not batch.num_rows:
                continue
            counts = batch["n"].to_numpy()
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            fresh = {name: np.repeat(batch[name].to_numpy(), counts) for name in ("key", "doc", "version")}
            fresh |= {"place": np.repeat(batch["first"].to_numpy(), counts) + within, "hash": passages.hashes(batch["content"], counts)}
            every = {name: np.concatenate([carried[name], fresh[name]]) for name in names}
            order = np.argsort(every["hash"], kind="stable")
            ordered = every["hash"][order]
            opens = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
            group = np.cumsum(opens) - 1
            heads = order[opens]
            goes = np.zeros(len(order), bool)
            if passages.first_stays:
                goes[order] = every["doc"][order] > every["doc"][heads][group]
            else:
                twice = np.concatenate([np.zeros(len(carried["key"]), bool), np.repeat(batch["twice"].to_numpy(zero_copy_only=False), counts)])
                goes[order] = (np.bincount(group) + np.bincount(group, twice[order]))[group] > 1
            at = np.flatnonzero(goes)
            doc, version, place = (every[name][at] for name in ("doc", "version", "place"))
            breaks = np.ones(len(at), bool)
            breaks[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (place[1:] != place[:-1] + 1)
            starts = np.flatnonzero(breaks)
            stops = np.append(starts[1:], len(at))[: len(starts)] - 1
            columns = [doc[starts], version[starts], place[starts], place[stops] + passages.length]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "version", "first", "end"])
            row = np.repeat(np.arange(batch.num_rows), counts)[goes[len(carried["key"]) :]]
            within = within[goes[len(carried["key"]) :]]
            copies = pc.list_value_length(batch["further"]).to_numpy()[row]
            of = np.repeat(np.arange(len(row)), copies)
            if len(of):
                lists = batch["further"]
                at = lists.offsets.to_numpy()[row[of]] - lists.offsets.to_numpy()[0] + np.arange(len(of)) - (np.cumsum(copies) - copies)[of]
                place = lists.flatten().to_numpy()[at] + within[of]
                columns = [batch["doc"].to_numpy()[row[of]], batch["version"].to_numpy()[row[of]], place, place + passages.length]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "version", "first", "end"])
            heads = np.sort(heads)
            heads = heads[every["key"][heads] == every["key"][-1]]
            carried = {name: every[name][heads] for name in names}

    grouped = contents.repartition("key").sortWithinPartitions("key", "doc", "version", "first")
    ranges = grouped.mapInArrow(compare, "doc long, version long, first long, end long")
    return ranges.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))


def with_ranges(documents: DataFrame, passages: Passages) -> DataFrame:
    """Add a last column, ``passage_ranges``: what :func:`repeated_ranges` finds in a document, null if nothing.

    Rows are told apart by id (missing ones share a number) and a hash of the text. Columns of
    ``documents`` may bear any names.
    """
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version")]
    ranges = repeated_ranges(documents.select(*key, "text"), passages)
    rows = documents.select(*key, F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    return rows.join(ranges, ["doc", "version"], "left").select("row.*", F.col("ranges").alias("passage_ranges"))


def covered(ranges: pa.ListArray, begins: np.ndarray, total: int) -> np.ndarray:
    """Which letters of texts laid end to end lie in their ranges; text i begins at ``begins[i]``."""
    found = ranges.flatten()
    shift = np.repeat(begins, pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False))
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, found.field("first").to_numpy() + shift, 1)
    np.add.at(change, found.field("end").to_numpy() + shift, -1)
    return np.cumsum(change[:-1]) > 0
