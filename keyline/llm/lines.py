"""Removal of lines that many documents share.

The hashes of all repeated lines are indexed by sharded minimal perfect hash
functions: each line has its own slot in compact arrays that hold a fingerprint,
the number of documents and the document that may keep the line.  Documents
probe these arrays; no line's text ever leaves its document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.shards import BLOCK_BYTES, MULTIPLIER, NO_ID, SHARD_KEYS, settle_in_shards, text_bytes
from keyline.llm.text import SPACES

MIN_CHARS = 40
MIN_DOCS = 5


class PerfectHash:
    """A minimal perfect hash function: each of its keys gets a slot from 0 to their number less 1.

    At each level the keys left hash into a bit array; those alone at their bit
    set it and are placed, the others go on.  A key's slot is the number of bits
    set before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = -(-3 * len(keys) // 128) * 64 + 64
            at = self._places(keys, size, len(self.levels))
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = placed + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((size, bits, before))
            placed += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, size: int, level: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level + 1)) * MULTIPLIER
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for keys that the function was not made for."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._places(keys[left], size, level)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[word] + np.bitwise_count(below))[here]
            left = left[~here]
        return found


class LineIndex:
    """Arrays of what is known about each repeated line, at the slot of its hash."""

    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> None:
        self.slot_of = PerfectHash(keys)
        order = np.empty(len(keys), np.int64)
        order[self.slot_of.slots(keys)] = np.arange(len(keys))
        self.fingerprints, self.counts, self.keepers = fingerprints[order], counts[order], keepers[order]

    def probe(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line how many documents hold it (0: not indexed) and which may keep it."""
        if not len(self.counts):
            return np.zeros(len(keys), np.int64), np.full(len(keys), NO_ID)
        slots = self.slot_of.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == fingerprints)
        return np.where(known, self.counts[slots], 0), np.where(known, self.keepers[slots], NO_ID)


def line_key(line: str) -> str:
    """The line without white space at its ends; its bytes' A-Z are lower-cased when hashed."""
    return line.strip(SPACES)


def _hashes(text: str | None, min_chars: int) -> list[tuple[int, int] | None]:
    """For each line its key's hash and fingerprint; None for short lines."""
    keys = map(line_key, (text or "").split("\n"))
    lowered = [key.encode().lower() if len(key) >= min_chars else None for key in keys]
    return [k and (xxh64_intdigest(k, 1), xxh64_intdigest(k, 2)) for k in lowered]


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, the kept ``text`` and ``rest``, all other columns, for each row.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold, compared without white space at its ends and without
    regard to A-Z in upper or lower case, is dropped everywhere but in the
    document with the largest id.  Ids are integers.  Rows that repeat an id are
    one document; rows without an id are one too, the smallest.  A null text is
    one empty line and becomes an empty text.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias("rest"))
    size = text_bytes(docs)
    blocks, shards = size // BLOCK_BYTES + 1, size // 20 // SHARD_KEYS + 1
    rest_type = docs.schema["rest"].dataType.simpleString()

    def ids(table: pa.Table) -> list[int]:
        return [NO_ID if x is None else x for x in table["doc_id"].to_pylist()]

    def ask(table: pa.Table) -> list[np.ndarray]:
        held = {(*h, i) for i, text in zip(ids(table), table["text"]) for h in _hashes(text.as_py(), min_chars) if h}
        rows = sorted(held)
        keys = np.array([r[0] for r in rows], np.uint64)
        prints = np.array([r[1] for r in rows], np.uint64)
        owners = np.array([r[2] for r in rows], np.int64)
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return [keys, prints[first], counts, np.maximum.reduceat(owners, first) if len(first) else owners]

    def settle(keys: list, notes: list) -> list:
        every, first, group = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        prints, counts, owners = (np.concatenate(x) for x in zip(*notes))
        total = np.bincount(group, counts, len(every)).astype(np.int64)
        keepers = np.full(len(every), NO_ID)
        np.maximum.at(keepers, group, owners)
        repeated = total > 1
        index = LineIndex(every[repeated], prints[first][repeated], total[repeated], keepers[repeated])
        return [index.probe(k, n[0]) for k, n in zip(keys, notes)]

    def finish(table: pa.Table, answers: list) -> dict:
        keys = ask(table)[0]
        shared = answers[0] >= min_docs
        keeper_of = dict(zip(keys[shared].tolist(), answers[1][shared].tolist()))
        kept, n_lines, n_dropped = [], [], []
        for doc_id, text in zip(ids(table), table["text"].to_pylist()):
            lines = (text or "").split("\n")
            stays = [h is None or keeper_of.get(h[0], doc_id) == doc_id for h in _hashes(text, min_chars)]
            kept.append("\n".join(x for x, stay in zip(lines, stays) if stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - sum(stays))
        return {"doc_id": table["doc_id"], "n_lines": n_lines, "n_dropped": n_dropped,
                "text": pa.array(kept, pa.string()), "rest": table["rest"]}

    return settle_in_shards(
        docs, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)), shards, ask, settle, finish,
        [np.uint64, np.int64, np.int64], [np.int64, np.int64],
        f"doc_id long, n_lines long, n_dropped long, text string, rest {rest_type}")
