"""The tree of beginnings that conversations share.

A node is a distinct sequence of first turns.  Conversations are sorted by their
turns and dealt to shards as ranges, so that a subtree lies in one shard unless
the shard's edge cuts it.  A shard indexes each turn at each position by a bitmap of
the conversations that have it there; intersecting a node's bitmap with those of the
next position gives its children, depth first.

A node that holds a shard's first or last conversation may go on in the next shard.
Only such nodes, a few for each shard, are put together over all shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.tables import written

SHARD_CONVERSATIONS = 4096
SHARD_BITS = 33
TURN = 16  # bytes of a turn's digest
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
SHARD_NODE = f"{NODE}, shard long, path binary, parent_path binary, edges array<long>, text_bytes long, first_end long, ends string"


def _key(turns: Column) -> Column:
    """The digests of all turns, one after the other; equal beginnings have equal bytes."""
    digests = F.transform(turns, lambda t: F.md5(F.concat(
        F.octet_length(_filled(t, "role")).cast("string"), F.lit(":"), _filled(t, "role"), _filled(t, "text"))))
    return F.unhex(F.array_join(digests, ""))


def _filled(turn: Column, name: str) -> Column:
    return F.coalesce(turn[name], F.lit(""))


class _Node:
    """A node within a shard; its sums leave out children that other shards may share."""

    def __init__(self, members: int, at: int, parent: int, text_bytes: int) -> None:
        self.members, self.at, self.parent, self.text_bytes = members, at, parent, text_bytes
        self.conv_id: int | None = None
        self.children = self.leaves = self.saved = 0
        self.path: bytes | None = None


def shard_nodes(shard: int, ids: list[int], keys: list[bytes], sizes: list[list[int]]) -> list[tuple]:
    """The nodes of a shard's conversations, which are sorted by key and id, as rows of ``SHARD_NODE``."""
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for k, key in enumerate(keys):
        for at in range(0, len(key), TURN):
            having[at, key[at : at + TURN]] |= 1 << k
        ending[len(key)] |= 1 << k
    first, last = 1, 1 << len(ids) - 1
    nodes, waiting = [], [_Node((1 << len(ids)) - 1, 0, -1, 0)]
    while waiting:
        node = waiting.pop()
        if node.members & (first | last):
            some = keys[0] if node.members & first else keys[-1]
            parent = nodes[node.parent].path if nodes else b""
            node.path = hashlib.md5(parent + some[node.at - TURN : node.at]).digest() if nodes else b""
        rest = node.members & ~ending.get(node.at, 0)
        while rest:
            k = (rest & -rest).bit_length() - 1
            child = node.members & having[node.at, keys[k][node.at : node.at + TURN]]
            rest &= ~child
            waiting.append(_Node(child, node.at + TURN, len(nodes), sizes[k][node.at // TURN]))
        nodes.append(node)

    rows = []
    for node in reversed(nodes):  # children before their parents
        over = nodes[node.parent] if node.parent >= 0 else None
        ended = node.members & ending.get(node.at, 0)
        start = (ended & -ended).bit_length() - 1
        ends = ids[start : start + ended.bit_count()] if ended else []
        listed, n = ",".join(map(str, ends)), node.members.bit_count()
        node.conv_id = min(x for x in (node.conv_id, *ends[:1]) if x is not None)
        if over:
            over.conv_id = min(node.conv_id, node.conv_id if over.conv_id is None else over.conv_id)
        edges = None
        if node.path is None:
            node.leaves += node.children == 0
            node.saved += (n - 1) * node.text_bytes
            over.children, over.leaves, over.saved = over.children + 1, over.leaves + node.leaves, over.saved + node.saved
        else:
            edges = [2 * shard + side for side, edge in enumerate((first, last)) if node.members & edge]
        rows.append([node, n, hashlib.sha256(listed.encode()).hexdigest() if ends else NO_ENDS, edges,
                     ends[0] if ends else None, listed if edges else None])
    found = []
    for node, n, digest, edges, first_end, listed in rows:
        over = nodes[node.parent] if node.parent >= 0 else None
        known = over.conv_id if over and over.path is None else None
        found.append((node.conv_id, node.at // TURN, known, n, node.children, node.leaves, node.saved, digest, shard,
                      node.path, over.path if over else None, edges, node.text_bytes, first_end, listed))
    return found


def _grow(batches: Iterator[pa.RecordBatch], shard_size: int) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << SHARD_BITS
    types = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(),
                                pa.string()]
    names = [part.split()[0] for part in SHARD_NODE.split(", ")]
    for batch in batches:
        for a in range(0, len(batch), shard_size):
            part = batch.slice(a, shard_size)
            rows = shard_nodes(shard, *(part[c].to_pylist() for c in ("conv_id", "key", "sizes")))
            shard += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path over its rows, which follow each other; no list is ever held whole."""
    path, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    yield done()
                path, digest = row["path"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ends"].encode())
    if digest:
        yield done()


def _across_shards(shared: DataFrame) -> DataFrame:
    """The nodes that shards share, put together, with their ``path``.

    A shard's edges are its first and last conversation.  Each node belongs to the
    smallest edge that passes it; what belongs to an edge is the lower part of its
    path.  So a node's subtree is, for every edge that passes it, what belongs to
    that edge from there on down.
    """
    merged = written(shared.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max("text_bytes").alias("text_bytes"),
        F.min(F.array_min("edges")).alias("owner")), "shared-nodes")
    below = merged.groupBy(F.col("parent_path").alias("path")).agg(F.count("*").alias("n_shared"))
    own = merged.join(below, "path", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("n_shared", F.lit(0))).select(
        "path", "owner", "n_children", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved"))
    passed = shared.select("path", "depth", F.explode("edges").alias("edge")).join(own, "path")
    mine, deeper = F.col("edge") == F.col("owner"), Window.partitionBy("edge").orderBy(F.desc("depth"))
    sums = passed.select("path", "n_children", *[F.sum(F.when(mine, F.col(c)).otherwise(0)).over(deeper).alias(c)
                                                 for c in ("leaves", "saved")])
    sums = sums.groupBy("path").agg(F.max("n_children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
                                    F.sum("saved").alias("saved_tokens"))
    ends = (shared.where("first_end is not null").select("path", "first_end", "ends").repartition("path")
            .sortWithinPartitions("path", "first_end").select("path", "ends")
            .mapInArrow(_hash_ends, "path binary, ends_sha256 string"))
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return (merged.select("path", "parent_path", "conv_id", "depth", "n_convs").join(sums, "path").join(ends, "path", "left")
            .join(parents, "parent_path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns",
                shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct beginning of ``conversations``, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``; null fields
    are empty, null arrays have no turns.  ``conv_id`` is the smallest conversation
    that begins so and names the node together with ``depth``, its number of turns.
    ``n_convs`` counts these conversations, ``n_children`` and ``n_leaves`` the
    next nodes and those without any, itself included.  ``saved_tokens`` are the bytes of
    text that storing each node once saves in its subtree.  ``ends_sha256`` is the digest of
    the ids that end here, ascending and joined by commas.

    Ids are integers; rows that repeat one are conversations of their own, rows without
    one can't be named and are left out.  Without conversations there are no nodes.
    A conversation is held whole in one row; its texts are reduced to digests first.
    Results don't depend on ``shard_size``, the conversations that are indexed together.
    """
    turns = F.coalesce(F.col(turns_col), F.array())
    keyed = written(conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), _key(turns).alias("key"),
        F.transform(turns, lambda t: F.octet_length(_filled(t, "text"))).alias("sizes")), "conversations")
    ranges = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = written(ranges.mapInArrow(partial(_grow, shard_size=shard_size), SHARD_NODE), "nodes")
    names = [part.split()[0] for part in NODE.split(", ")]
    shared = nodes.where("path is not null")
    merged = written(_across_shards(shared), "merged-nodes")
    inner = nodes.where("path is null")
    parents = shared.select("shard", "path").join(merged.select("path", F.col("conv_id").alias("over")), "path")
    hanging = (inner.where("parent_path is not null").join(parents.withColumnRenamed("path", "parent_path"), ["shard", "parent_path"])
               .withColumn("parent_conv_id", F.col("over")))
    return inner.where("parent_path is null").select(names).unionAll(hanging.select(names)).unionAll(merged.select(names))
