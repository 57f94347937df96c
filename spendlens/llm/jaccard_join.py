"""Link documents whose sets of five-word shingles are 75 % alike, by blocked sparse products."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.shared import stored
from spendlens.llm.words import joined, mixed, slices, split_words, text_column, window_hashes

SHINGLE = 5
"""Words in a shingle."""
PERCENT = 75
"""Two sets are linked if their intersection has at least this share of their union."""
MAX_COMMON = 2_000_000
"""Most shingles that can count as common; bounds what is sent to the workers."""
PAIRED_GROUP = 64
"""Sets sharing a shingle are paired one by one up to this number, and linked to one of them beyond it."""
BLOCK = 2_000
"""Sets whose overlaps are counted at once."""
COLUMNS = 4_096
"""Shingles of a dense product that are held at once."""


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, with the number of the text, in order of text and hash.

    A text of one to four words has one shingle, its whole word sequence.
    """
    words = split_words(pc.ascii_lower(texts))
    if not len(words.codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, sizes, documents = words.hashes(), np.diff(words.offsets), words.documents
    runs = window_hashes(hashes, SHINGLE)
    inside = np.flatnonzero(documents[: len(runs)] == documents[len(hashes) - len(runs) :])
    shingles, owners = [runs[inside]], [documents[inside]]
    for size in range(1, SHINGLE):
        few = np.flatnonzero(sizes == size)
        starts = words.offsets[few]
        whole = hashes[starts]
        for further in range(1, size):
            whole = joined(whole, hashes[starts + further])
        shingles.append(mixed(whole ^ np.uint64(size)))
        owners.append(few)
    shingles, owners = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[fresh], owners[fresh]


def set_names(shingles: np.ndarray, owners: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a hash of each text's set. Equal sets have equal hashes; an empty one has 0."""
    sizes = np.bincount(owners, minlength=number)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, np.where(sizes > 0, mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0).astype(np.uint64).view(np.int64)


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a set has to share with any set linked to it."""
    return -(-PERCENT * sizes // 100)


def is_linked(overlap: np.ndarray | int, sizes: np.ndarray | int) -> np.ndarray | bool:
    """Whether an overlap reaches the bound for the sum of both sets' sizes."""
    return 100 * overlap >= PERCENT * (sizes - overlap)


def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name, size and parity bits of every document's set.

    The bits say for each of a power of two of buckets whether it has an odd number of shingles. Where
    two sets' bits differ their sets differ, which bounds their overlap from above.
    """
    for batch in slices(batches):
        shingles, owners = shingle_sets(text_column(batch["text"]))
        sizes, names = set_names(shingles, owners, batch.num_rows)
        ends, bits = np.cumsum(sizes), []
        for size, end in zip(sizes.tolist(), ends.tolist()):
            buckets = max(64, 1 << max(0, size - 1).bit_length())
            odd = np.bincount((shingles[end - size : end] & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
            bits.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
        columns = [batch["doc_id"].cast(pa.int64()), pa.array(names), pa.array(sizes), pa.array(bits, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n", "bits"])


def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that three or more documents of a task share."""
    found, held = [], 0

    def counted() -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(found), return_counts=True)
        often = counts > 2
        return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    for batch in slices(batches):
        found.append(shingle_sets(text_column(batch["text"]))[0])
        held += len(found[-1])
        if held > 5_000_000:
            yield counted()
            found, held = [], 0
    if held:
        yield counted()


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and their counts, in order of the shingle.

    Shingles count as common from the smallest power of two on that leaves at most ``MAX_COMMON`` of
    them. They only decide on an order in which sets are searched, so a count that is too low costs
    time and never a link.
    """
    counts = stored(documents.mapInArrow(count_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "shingles")
    powers = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    within = [row["power"] for row, total in zip(powers, accumulate(row["count"] for row in powers)) if total <= MAX_COMMON]
    found = counts.where(F.col("n") >= F.lit(2 ** min(within, default=62))).toArrow()
    shingles, often = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], often[order]


def first_members(documents: DataFrame, common: tuple[np.ndarray, np.ndarray], times: int = 1) -> DataFrame:
    """The rarest shingles of every set, as many as it can lack of a linked one, and one more.

    ``common`` has the shingles that count as common and how often they occur, in order of the shingle.
    With ``times`` a multiple of what a set can lack is listed.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def list_first_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in slices(batches):
            shingles, owners = shingle_sets(text_column(batch["text"]))
            sizes, names = set_names(shingles, owners, batch.num_rows)
            single = np.zeros(batch.num_rows, bool)
            single[np.unique(names, return_index=True)[1]] = True
            kept = single[owners]
            shingles, owners = shingles[kept], owners[kept]
            often = np.zeros(len(shingles), np.int64)
            if len(common):
                places = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                often = np.where(common[places] == shingles, counts[places], 0)
            order = np.lexsort((shingles, often, owners))
            shingles, owners = shingles[order], owners[order]
            sizes_left = np.where(single, sizes, 0)
            place = np.arange(len(owners)) - (np.cumsum(sizes_left) - sizes_left)[owners]
            first = place <= times * (sizes - least_overlap(sizes))[owners]
            columns = [shingles[first].view(np.int64), names[owners[first]], sizes[owners[first]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "node", "n"])

    return documents.mapInArrow(list_first_members, "shingle long, node long, n long")


def with_crowded(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``common`` with the shingles that more than ``PAIRED_GROUP`` sets would be searched by.

    A shingle can be too thinly spread for any task to see it often and still bring many sets together
    in a large corpus. Searched by rarer ones, sets that only share a passage are kept apart. Twice
    the first members are counted, since those behind move up when crowded ones move back.
    """
    counts = first_members(documents, common, times=2).groupBy("shingle").agg(F.count("*").alias("n"))
    found = counts.where(F.col("n") > PAIRED_GROUP).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
    shingles = np.concatenate([common[0], found["shingle"].to_numpy().view(np.uint64)])
    often = np.concatenate([common[1], found["n"].to_numpy()])
    order = np.lexsort((-often, shingles))
    shingles, often = shingles[order], often[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    return shingles[fresh], often[fresh]


def candidate_pairs(documents: DataFrame) -> DataFrame:
    """Pairs of set names (``a``, ``b``) that may be linked; ``sure`` marks those that keep a large group together.

    All sets are searched in one order, rare shingles first, so two linked sets share one of their
    first members. Sets that share such a member and whose sizes allow a link are paired. In a group
    of more than ``PAIRED_GROUP`` sets each is paired with the smallest name only, and the group is
    compared as a whole later.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of shingle, size and name. At most ``PAIRED_GROUP`` sets of the open shingle are carried."""
        names = ("shingle", "node", "n")
        rest = {name: np.zeros(0, np.int64) for name in names}
        hub: tuple[int, int] | None = None
        for batch in batches:
            rows = {name: np.concatenate([rest[name], batch[name].to_numpy()]) for name in names}
            fresh = np.ones(len(rows["node"]), bool)
            fresh[1:] = (rows["node"][1:] != rows["node"][:-1]) | (rows["shingle"][1:] != rows["shingle"][:-1])
            shingle, node, n = (rows[name][fresh] for name in names)
            opens = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            group = np.cumsum(np.append(True, shingle[1:] != shingle[:-1])) - 1
            sizes = np.diff(np.append(opens, len(shingle)))
            large = sizes > PAIRED_GROUP
            if hub and hub[0] == shingle[0]:
                large[0] = True
            heads = node[opens]
            if hub and hub[0] == shingle[0]:
                heads[0] = hub[1]
            found = [(heads[group][large[group]], node[large[group]], np.ones(int(large[group].sum()), bool))]
            for distance in range(1, min(PAIRED_GROUP, int(sizes.max()))):
                left = np.flatnonzero(~large[group[:-distance]] & (group[:-distance] == group[distance:]))
                left = left[100 * n[left] >= PERCENT * n[left + distance]]
                found.append((node[left], node[left + distance], np.zeros(len(left), bool)))
            a, b, sure = (np.concatenate(x) for x in zip(*found))
            least, most = np.minimum(a, b), np.maximum(a, b)
            pairs = pa.table({"a": least, "b": most, "sure": sure}).filter(pa.array(least != most))
            yield from pairs.group_by(["a", "b"]).aggregate([("sure", "max")]).rename_columns(["a", "b", "sure"]).to_batches()
            hub = (int(shingle[-1]), int(heads[-1])) if large[-1] else None
            tail = slice(len(shingle) - 1 if large[-1] else int(opens[-1]), None)
            rest = {"shingle": shingle[tail], "node": node[tail], "n": n[tail]}

    members = first_members(documents, with_crowded(documents, common_shingles(documents)))
    grouped = members.repartition("shingle").sortWithinPartitions("shingle", "n", "node")
    return grouped.mapInArrow(pair, "a long, b long, sure boolean").groupBy("a", "b").agg(F.max("sure").alias("sure"))


def may_be_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose parity bits differ so often that their overlap cannot reach the bound."""
    for batch in batches:
        kept = []
        for sure, n, m, left, right in zip(*(batch[name].to_pylist() for name in ("sure", "n_a", "n_b", "bits_a", "bits_b"))):
            width = 8 * min(len(left), len(right))
            halves = [int.from_bytes(bits, "little") for bits in (left, right)]
            folded = [bits if bits < 1 << width else (bits >> width) ^ (bits & ((1 << width) - 1)) for bits in halves]
            kept.append(sure or is_linked((n + m - (folded[0] ^ folded[1]).bit_count()) // 2, n + m))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def linked_within(shingles: np.ndarray, owners: np.ndarray, number: int) -> np.ndarray:
    """For each of some sets the first one that it is connected with, directly or through others.

    A row of the product of the sets-by-shingles matrix with its transpose holds one set's overlaps
    with all others. Rows are worked out for sets outside the largest component found so far until
    none is left: any two sets in different components then have been compared.
    """
    sizes = np.bincount(owners, minlength=number)
    codes = np.unique(shingles, return_inverse=True)[1]
    by_code = np.argsort(codes, kind="stable")
    holders, ends = owners[by_code], np.cumsum(np.bincount(codes))
    lengths = np.diff(ends, prepend=0)
    by_owner, stops = codes[np.argsort(owners, kind="stable")], np.cumsum(sizes)
    labels, done = np.arange(number), np.zeros(number, bool)
    while True:
        open_sets = np.flatnonzero(~done & (labels != np.bincount(labels).argmax())) if done.any() else np.arange(number)
        if not len(open_sets):
            return labels
        row = open_sets[0]
        own = by_owner[stops[row] - sizes[row] : stops[row]]
        counts = lengths[own]
        places = np.repeat(ends[own] - np.cumsum(counts), counts) + np.arange(counts.sum())
        overlap = np.bincount(holders[places], minlength=number)
        alike = np.unique(labels[is_linked(overlap, sizes[row] + sizes) & (overlap > 0)])
        labels[np.isin(labels, alike)] = alike[0]
        done[row] = True


def linked_documents(shingles: np.ndarray, owners: np.ndarray, copies: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each of some sets how many documents have a set of another side that is linked with it.

    ``copies`` says how many documents have a set. All rows of the sets' product are worked out:
    shingles that many sets hold by a dense product, the others from lists of their holders.
    """
    number = len(copies)
    sizes = np.bincount(owners, minlength=number)
    codes, holders = np.unique(shingles, return_inverse=True, return_counts=True)[1:]
    common = np.flatnonzero((holders > 1) & (16 * holders > number))
    column = np.full(len(holders), -1)
    column[common] = np.arange(len(common))
    column = column[codes]
    overlaps = np.zeros((number, number), np.float32)
    for start in range(0, len(common), COLUMNS):
        within = np.flatnonzero((column >= start) & (column < start + COLUMNS))
        dense = np.zeros((number, min(COLUMNS, len(common) - start)), np.float32)
        dense[owners[within], column[within] - start] = 1
        overlaps += dense @ dense.T

    rare = np.flatnonzero((column < 0) & (holders[codes] > 1))
    by_code = rare[np.argsort(codes[rare], kind="stable")]
    lengths = np.bincount(codes[rare], minlength=len(holders))
    ends = np.cumsum(lengths)
    rare_codes = np.split(codes[rare], np.searchsorted(owners[rare], np.arange(1, number)))
    found = np.zeros(number, np.int64)
    for row, own in enumerate(rare_codes):
        overlap = overlaps[row].astype(np.int64)
        if len(own):
            counts = lengths[own]
            places = np.repeat(ends[own] - np.cumsum(counts), counts) + np.arange(counts.sum())
            overlap += np.bincount(owners[by_code[places]], minlength=number)
        found[row] = copies[is_linked(overlap, sizes[row] + sizes) & (overlap > 0) & (sides != sides[row])].sum()
    return found


def linked_sets(documents: DataFrame, sets: DataFrame, count_links: bool = False) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets linked with another one, directly or through others.

    Each row also has ``n_links``: documents whose sets are found linked with ``a`` there, 0 if not asked
    for. Its sum over all rows of a set leaves out documents with that set itself.
    """
    by_node = sets.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.count("*").alias("copies")
    )
    by_node = stored(by_node, "sets")
    side = lambda name: by_node.selectExpr(f"node AS {name}", f"n AS n_{name}", f"bits AS bits_{name}")
    pairs = candidate_pairs(documents).join(side("a"), "a").join(side("b"), "b")
    families = connected_components(pairs.mapInArrow(may_be_linked, "a long, b long"))
    families = stored(families.unionAll(families.select("root", "root").distinct()), "families")

    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = stored(blocks, "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = families.join(blocks, "root").select("node", "root", own.alias("own"), other.alias("other"))
    block = F.struct("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = members.join(by_node.select("node", "doc_id", "copies"), "node").select("doc_id", "node", "own", "copies", block.alias("block"))
    texts = documents.join(members.groupBy("doc_id").agg(F.collect_list(F.struct("node", "own", "copies", "block")).alias("blocks")), "doc_id")
    texts = texts.select("text", F.explode("blocks").alias("member")).select("text", "member.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of block, so one block at a time is held."""
        held: dict[int, tuple[int, int, np.ndarray]] = {}
        current = None

        def linked() -> pa.RecordBatch:
            nodes = np.array(list(held))
            own, copies, members = zip(*held.values())
            shingles, owners = np.concatenate(members), np.repeat(np.arange(len(held)), list(map(len, members)))
            labels, found = linked_within(shingles, owners, len(held)), np.zeros(len(held), np.int64)
            if count_links:
                sides = np.array(own) if current["i"] != current["j"] else np.arange(len(held))
                found = linked_documents(shingles, owners, np.array(copies), sides)
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels]), pa.array(found)], ["a", "b", "n_links"])

        for batch in slices(batches):
            shingles, owners = shingle_sets(text_column(batch["text"]))
            names = set_names(shingles, owners, batch.num_rows)[1].tolist()
            parts = np.split(shingles, np.searchsorted(owners, np.arange(1, batch.num_rows)))
            columns = (batch[name].to_pylist() for name in ("node", "own", "copies", "block"))
            for node, own, copies, block, name, part in zip(*columns, names, parts):
                if block != current and held:
                    yield linked()
                    held = {}
                current = block
                if name == node:  # else another text under the same id
                    held[node] = own, copies, part
        if held:
            yield linked()

    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, n_links long")


def jaccard_components(documents: DataFrame, count_links: bool = False) -> DataFrame:
    """For every document the size of its shingle set and the smallest id that it is linked with.

    Shingles are five consecutive words in lower case; two documents link when their sets share 75 %
    of their union, and ``component_id`` is the smallest ``doc_id`` reachable over links. Documents
    with equal sets are compared once. Null and empty texts have no shingles and no links. Texts that
    occur only without an id link with equal texts alone, and have no component_id. Other columns are ignored.
    With ``count_links`` a last column ``n_links`` says with how many other documents each one is linked directly.
    """
    documents = documents.select("doc_id", "text")
    sets = stored(documents.mapInArrow(list_sets, "doc_id long, node long, n long, bits binary"), "shingle-sets")
    compared = linked_sets(documents, sets, count_links)
    if count_links:
        compared = stored(compared, "linked-sets")
    roots = connected_components(compared)
    named = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    rooted = stored(named.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root")), "roots")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("node", "component_id")
    if count_links:
        others = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
        links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
        components = components.join(named.join(others, "node", "left").select("node", links.alias("n_links")), "node")
    components = stored(components, "components")
    found = sets.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return found.join(components, "node", "left").select(*columns)


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal documents among all documents of a folder, and each one's number of links."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"), count_links=True)
