"""Shared beginnings of conversations: a trie whose nodes are prefixes, built by peeling off last turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.shared import stored
from spendlens.llm.words import mixed

NODE = ["depth", "first_key", "second_key"]
"""What tells nodes apart: the number of turns and 128 bits of hash over them."""
ID_BLOCK_BITS = 9
"""Conversations with neighbouring ids that end at one node travel in blocks of up to 2 ** 9."""

PATHS = "conv_id long, first_keys array<long>, second_keys array<long>, chars array<long>"
PEELED = (
    "depth long, first_key long, second_key long, first_parent long, second_parent long, has_children boolean,"
    " conversations long, text long, least long"
)


def turn_lists(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation with its turns in order, each as two hashes and a length."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        "turn", role.alias("role"), F.xxhash64(role, text).alias("first"), F.xxhash64(text, role, F.lit(1)).alias("second"),
        F.length(text).cast("long").alias("chars"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        bare = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
        rows = rows.unionAll(bare)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", *(F.col(f"turns.{name}").alias(name) for name in ("first", "second", "chars")))


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and where each list begins and ends among them."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the hashes of turns into hashes of everything up to each turn."""
    for batch in batches:
        columns = [batch["conv_id"]]
        for name in ("first", "second"):
            hashes, offsets = flat(batch[name])
            places = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
            running = np.bitwise_xor.accumulate(np.concatenate([[0], mixed(hashes.view(np.uint64) + mixed(places.astype(np.uint64) + np.uint64(1)))]).astype(np.uint64))
            keys = running[1:] ^ np.repeat(running[offsets[:-1]], np.diff(offsets))
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64))))
        chars, offsets = flat(batch["chars"])
        columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(chars)))
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "first_keys", "second_keys", "chars"])


def peeled(batches: Iterator[pa.RecordBatch], once: bool) -> Iterator[pa.RecordBatch]:
    """The nodes above the conversations of each batch, found from the deepest level upwards.

    At every depth, conversations that end there join the nodes left over from below. Equal ones
    merge and become nodes of this depth. Then each loses its last turn, and the next depth begins.

    Rows bring a number of ``conversations`` and a number ``least``. A node gets the sum of the
    former, the smallest of the latter, and the length of its last turn, as often as its
    conversations count. With ``once`` the length counts once, and only if one of the
    conversations has a ``least`` depth that the node reaches. Lengths add up towards the root.
    """
    for batch in batches:
        if not len(batch):
            continue
        first, offsets = flat(batch["first_keys"])
        second, chars = flat(batch["second_keys"])[0], flat(batch["chars"])[0]
        lengths = np.diff(offsets)
        counts, least = batch["conversations"].to_numpy(), batch["least"].to_numpy()
        by_length = np.argsort(lengths, kind="stable")
        bounds = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
        rows = number = lowest = text = np.zeros(0, np.int64)
        found = []
        for depth in range(lengths.max(), -1, -1):
            ended = by_length[bounds[depth] : bounds[depth + 1]]
            inner = np.concatenate([np.ones(len(rows), bool), np.zeros(len(ended), bool)])
            rows, number = np.concatenate([rows, ended]), np.concatenate([number, counts[ended]])
            lowest, text = np.concatenate([lowest, least[ended]]), np.concatenate([text, np.zeros(len(ended), np.int64)])
            places = offsets[rows] + depth - 1
            keys = first[places] if depth else np.zeros(len(rows), np.int64)
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
            rows, number = rows[order][starts], np.add.reduceat(number[order], starts)
            lowest, text = np.minimum.reduceat(lowest[order], starts), np.add.reduceat(text[order], starts)
            inner = np.logical_or.reduceat(inner[order], starts)
            places = offsets[rows] + depth - 1
            nothing = np.zeros(len(rows), np.int64)
            if depth:
                text = text + chars[places] * ((lowest <= depth) if once else number)
            found.append([
                np.full(len(rows), depth), first[places] if depth else nothing, second[places] if depth else nothing,
                first[places - 1] if depth > 1 else nothing, second[places - 1] if depth > 1 else nothing, inner, number, text, lowest,
            ])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], [field.split()[0] for field in PEELED.split(", ")])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its blocks of ids, which arrive in order."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"])):
            if key != node:
                if node is not None:
                    done.append([*node, digest.hexdigest()])
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*NODE, "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in [*node, digest.hexdigest()]], [*NODE, "ends_sha256"])


def ended_at(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    last = [F.coalesce(F.try_element_at(f"{name}_keys", F.lit(-1)), F.lit(0)).alias(f"{name}_key") for name in ("first", "second")]
    ends = paths.select("conv_id", F.size("first_keys").cast("long").alias("depth"), *last)
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return ordered.mapInArrow(digests, "depth long, first_key long, second_key long, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest conversation of each node's parent.

    Fewer than 1,000 nodes can have more than a thousandth of all nodes as children. These few are
    sent to every task, so that no task has to read all children of a crowded node.
    """
    total = nodes.count()
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("first_key").alias("first_parent"), F.col("second_key").alias("second_parent"),
        F.col("conv_id").alias("parent_conv_id"), "n_children",
    )
    crowded = F.broadcast(parents.where(F.col("n_children") * 1000 > total).drop("n_children"))
    others = parents.where((F.col("n_children") > 0) & (F.col("n_children") * 1000 <= total)).drop("n_children")
    edge = ["depth", "first_parent", "second_parent"]
    return nodes.join(crowded, edge).unionByName(nodes.join(crowded, edge, "left_anti").join(others, edge, "left"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations as a node of a trie, with what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list further
    ids, for conversations without any turn. Returns one row per node: ``conv_id``, the smallest
    conversation that begins with it; ``depth``, its number of turns (0 for the root, which all
    conversations share); ``parent_conv_id``, the ``conv_id`` of the node one turn shorter;
    ``n_convs``, ``n_children`` and ``n_leaves`` (nodes without children at or below it);
    ``saved_tokens``, the characters that need no second processing if each node at or below it is
    processed once; and ``ends_sha256``, a digest of the ids of conversations that end there.

    Tasks peel their conversations from the deepest turn upwards and send on one row per node, so
    copies and common beginnings merge before they are shuffled. A second peeling counts each
    node's text once, for the smallest conversation that has it.

    Null roles and texts count as empty, null turn numbers come first, and turns of one number are
    ordered by role, then by a hash of their text. Repeated rows are repeated turns. Rows without
    ``conv_id`` are left out; an empty table has no nodes. Other columns are ignored. Texts are
    hashed where they are read, so their length does not matter, but a conversation's turns, at 40
    bytes each, must fit into one row.
    """
    paths = stored(turn_lists(turns, conversations).mapInArrow(prefix_keys, PATHS), "conversation-paths")
    lists = ["first_keys", "second_keys", "chars"]
    every = paths.select(*lists, F.lit(1).cast("long").alias("conversations"), F.col("conv_id").alias("least"))
    nodes = every.mapInArrow(partial(peeled, once=False), PEELED).groupBy(*NODE).agg(
        F.min("first_parent").alias("first_parent"), F.min("second_parent").alias("second_parent"), F.max("has_children").alias("has_children"),
        F.sum("conversations").alias("n_convs"), F.sum("text").alias("text"), F.min("least").alias("conv_id"),
    )
    nodes = stored(nodes, "conversation-nodes")
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("least"), F.max((~F.col("has_children")).cast("long")).alias("conversations"))
    smallest = paths.join(owners, "conv_id").select(*lists, "conversations", "least")
    distinct = smallest.mapInArrow(partial(peeled, once=True), PEELED).select(*NODE, F.col("conversations").alias("n_leaves"), (-F.col("text")).alias("text"))
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("first_parent").alias("first_key"), F.col("second_parent").alias("second_key"),
        F.lit(1).cast("long").alias("n_children"),
    )
    parts = nodes.drop("has_children")
    for part in (distinct, children, ended_at(paths)):
        parts = parts.unionByName(part, allowMissingColumns=True)
    whole = parts.groupBy(*NODE).agg(
        *(F.max(name).alias(name) for name in ("conv_id", "n_convs", "first_parent", "second_parent", "ends_sha256")),
        F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("text").alias("saved_tokens"),
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return with_parents(stored(whole, "conversation-trie")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
