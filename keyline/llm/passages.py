"""Removal of word passages that the corpus has held before.

Every window of a fixed number of words gets a Rabin-Karp hash.  The windows are
counted over the corpus, and each one that starts earlier somewhere else is
removed; overlapping windows merge into maximal intervals of words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.shards import BLOCK_BYTES, MULTIPLIER, NO_ID, SHARD_KEYS, settle_in_shards, text_bytes
from keyline.llm.text import words

WINDOW = 20


def window_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """The Rabin-Karp hash of each run of ``window`` words, modulo 2**64.

    Hashes of runs of twice the length follow from two that touch; the bits of
    ``window`` say which lengths to join.
    """
    hashes, width, length = np.zeros(len(word_hashes) + 1, np.uint64), 0, 1
    part = word_hashes
    while length <= window:
        if window & length:
            n = len(word_hashes) - width - length + 1
            if n <= 0:
                return np.zeros(0, np.uint64)
            hashes = hashes[:n] * np.uint64(pow(int(MULTIPLIER), length, 2**64)) + part[width : width + n]
            width += length
        part = part[:-length] * np.uint64(pow(int(MULTIPLIER), length, 2**64)) + part[length:]
        length *= 2
    return hashes


def covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Whether each word lies in a window that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + window, minlength=n_words + 1)
    return np.cumsum(edges[:n_words]) > 0


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept ``text`` for each row of ``docs``.

    A word goes if it lies in a window whose words also start earlier: in a
    document with a smaller id, or earlier in the same one.  What is left is
    joined by single spaces.  Ids are integers; a missing id comes first, and
    rows that repeat an id count in the order of their texts.  Null texts have no
    words.  Windows are told apart by 64-bit hashes: among n of them, about
    n * n / 2**65 pairs agree by chance.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = text_bytes(docs)
    blocks, shards = size // BLOCK_BYTES + 1, size // 6 // SHARD_KEYS + 1
    # Blocks are ranges of ids, so that an earlier block holds earlier documents.
    bounds = sorted(set(docs.agg(F.percentile_approx(
        "doc_id", [k / blocks for k in range(1, blocks)] or [0.5], 100 * blocks)).first()[0] or []))

    @F.pandas_udf("long")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, np.int64), ids.to_numpy()))

    def hashed(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """The table in order, the hashes of all its windows and how many each row has."""
        order = [("doc_id", "ascending"), ("text", "ascending")]
        table = table.take(pc.sort_indices(table, sort_keys=order, null_placement="at_start"))
        each = []
        for text in table["text"]:
            tokens = words(text.as_py())
            each.append(window_hashes(np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens)), window))
        return table, np.concatenate(each), np.array([len(x) for x in each])

    def ask(table: pa.Table) -> list[np.ndarray]:
        return [np.unique(hashed(table)[1])]

    def settle(keys: list, notes: list) -> list:
        every = np.concatenate(keys)
        again = np.ones(len(every), bool)
        again[np.unique(every, return_index=True)[1]] = False
        return [[x] for x in np.split(again, np.cumsum([len(k) for k in keys])[:-1])]

    def finish(table: pa.Table, answers: list) -> dict:
        table, hashes, counts = hashed(table)
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        again = np.ones(len(hashes), bool)
        again[first] = False
        again |= answers[0][group]
        kept, n_words, n_removed = [], [], []
        for text, part in zip(table["text"], np.split(again, np.cumsum(counts)[:-1])):
            tokens = words(text.as_py())
            stays = ~covered(np.flatnonzero(part), window, len(tokens))
            kept.append(b" ".join(compress(tokens, stays.tolist())).decode())
            n_words.append(len(tokens))
            n_removed.append(len(tokens) - int(stays.sum()))
        return {"doc_id": table["doc_id"], "n_words": n_words, "n_removed": n_removed,
                "text": pa.array(kept, pa.string())}

    return settle_in_shards(docs, block_of(F.coalesce("doc_id", F.lit(NO_ID))), shards, ask, settle, finish, [], [np.bool_],
                            "doc_id long, n_words long, n_removed long, text string")
