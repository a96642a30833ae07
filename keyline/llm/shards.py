"""Counting hashes over the whole corpus, with the answers brought back to the texts.

Documents are grouped into blocks of a bounded amount of text.  Each block
reduces what it holds to sorted distinct 64-bit keys and sends every range of
keys to the shard that owns it, as packed arrays.  A shard sees a key once for
each block at most, however often the key occurs, so frequent keys make no large
groups.  A block writes to no shard for which it has no key, so there are never
more messages than keys.  The answers go back to the blocks that asked, where
they lie in the order of the block's own keys, and the texts are read again with
them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000
SHARD_KEYS = 3_000_000
NO_ID = int(np.iinfo(np.int64).min)  # stands for a missing id, before all others
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
Arrays = list[np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first: equal high bytes then compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts in ``docs``."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def settle_in_shards(docs: DataFrame, block: Column, shards: int, ask: Callable, settle: Callable, finish: Callable,
                     ask_types: list, answer_types: list, schema: str) -> DataFrame:
    """Run ``finish`` on every block of ``docs`` with the shards' answers to what the block asked.

    ``ask(table)`` gives the block's ascending distinct keys and arrays along
    them.  ``settle(keys, notes)`` gets, of all blocks in ascending order, the
    keys and notes that fall into one shard, and gives for each its answer
    arrays along its keys.  ``finish(table, answers)`` gets these arrays along all
    of the block's keys and gives a dictionary of columns for ``schema``.
    """
    blocked = docs.withColumn("block", block.cast("long"))
    starts = [np.uint64(k * 2**64 // shards) for k in range(1, shards)]

    def send(table: pa.Table) -> pa.Table:
        keys, *notes = ask(table)
        cuts = [0, *np.searchsorted(keys, starts), len(keys)] if shards > 1 else [0, len(keys)]
        asked = [k for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        parts = [slice(cuts[k], cuts[k + 1]) for k in asked]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(asked), pa.int64()),
            "shard": pa.array(asked, pa.int32()),
            "keys": pa.array([pack_keys(keys[p]) for p in parts], pa.binary()),
            "notes": pa.array([[pack(x[p]) for x in notes] for p in parts], pa.list_(pa.binary()))})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [unpack_keys(x.as_buffer()) for x in table["keys"]]
        notes = [[unpack(x, t) for x, t in zip(row.as_py(), ask_types)] for row in table["notes"]]
        answers = settle(keys, notes)
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "answers": pa.array([[pack(x) for x in row] for row in answers], pa.list_(pa.binary()))})

    def end(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.sort_by("shard")["answers"].to_pylist()
        joined = [np.concatenate([np.zeros(0, t), *(unpack(row[k], t) for row in rows)])
                  for k, t in enumerate(answer_types)]
        return pa.table(finish(table, joined))

    asked = blocked.groupBy("block").applyInArrow(send, "block long, shard int, keys binary, notes array<binary>")
    answered = asked.groupBy("shard").applyInArrow(answer, "block long, shard int, answers array<binary>")
    return blocked.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(end, schema)
