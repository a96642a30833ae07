"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints are linked if at most ``max_bits`` of their 64 bits differ,
and documents that links connect form one group.  Fingerprints meet if they
agree in enough blocks of bits: of ``max_bits + 2`` blocks, at most ``max_bits``
can differ, so any linked pair agrees in two.  Each fingerprint carries its
distances to a set of fixed pivots; as two fingerprints' distances to one pivot
differ by at most their own distance, a pair whose largest difference exceeds
``max_bits`` is discarded, and the bits of the others are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.components import connected_components
from keyline.llm.tables import written
from keyline.llm.text import lower_words

BITS = 64
HASH_SEED = 42
# Reference fingerprints: fixed hashes, so about half of their bits differ from any text's.
PIVOTS = [xxh64_intdigest(bytes([k])) for k in range(8)]
MAX_BUCKET = 500


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the text's word shingles.

    Repeated shingles count again; a text with fewer words is one shingle, one
    without words has fingerprint 0.
    """
    tokens = lower_words(text)
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(width))))
    n = len(tokens) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 255):  # so many bits add up in one byte
        part = hashes[k : k + 255].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return of(text)


def _signed(x: int) -> Column:
    return F.lit(x - 2**64 if x >= 2**63 else x).cast("long")


def _block_masks(blocks: int) -> list[int]:
    edges = [k * BITS // blocks for k in range(blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _linked(a: str, b: str, max_bits: int) -> Column:
    """Whether two rows pass the pivot test and then differ in at most ``max_bits`` bits."""
    apart = F.greatest(*(F.abs(F.col(f"{a}.d{k}") - F.col(f"{b}.d{k}")) for k in range(len(PIVOTS))))
    return (apart <= max_bits) & (F.bit_count(F.col(f"{a}.fp").bitwiseXOR(F.col(f"{b}.fp"))) <= max_bits)


def links(distinct: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    Buckets of over ``max_bucket`` fingerprints are not compared within: their
    members go on to the next turn, where more and smaller blocks must agree,
    so a dense group spreads over more buckets.  The last turn, at blocks of
    about four bits, compares all that is left.
    """
    pivots = [F.bit_count(F.col("fp").bitwiseXOR(_signed(p))).alias(f"d{k}") for k, p in enumerate(PIVOTS)]
    left, found = distinct.select("fp", *pivots), []
    for blocks in range(max_bits + 2, BITS // 4 + 1, 2):
        masks = _block_masks(blocks)
        # Each choice of blocks that must agree is a table of buckets, named by its mask.
        chosen = F.array(*(_signed(reduce(or_, c)) for c in combinations(masks, blocks - max_bits)))
        keys = F.transform(chosen, lambda m: F.struct(m.alias("tab"), F.col("fp").bitwiseAND(m).alias("bits")))
        keyed = left.withColumn("key", F.explode(keys)).select("key.*", "fp", *(f"d{k}" for k in range(len(PIVOTS))))
        last = blocks + 2 > BITS // 4
        sizes = keyed.groupBy("tab", "bits").count().where("count > 1")
        crowded = [] if last else [written(sizes.where(F.col("count") > max_bucket), "crowded")]
        if crowded and crowded[0].isEmpty():
            crowded, last = [], True
        if crowded:
            calm = keyed.join(crowded[0], ["tab", "bits"], "left_anti")
        else:
            calm = keyed
        same = reduce(and_, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("tab", "bits")))
        found.append(calm.alias("x").join(calm.alias("y"), same & (F.col("x.fp") < F.col("y.fp"))
                                          & _linked("x", "y", max_bits))
                     .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))
        if last:
            break
        left = written(keyed.join(crowded[0], ["tab", "bits"], "left_semi").drop("tab", "bits").distinct(), "crowded")
    return reduce(DataFrame.unionAll, found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``fp`` and ``component_id``, the smallest id of its group.

    Texts that are null or have no word share fingerprint 0 and so a group.
    Rows without an id belong to groups but never name one, unless no member
    has an id.  Copies are reduced to one fingerprint before anything is
    compared.
    """
    marked = written(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("fp")),
                     "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(links(distinct, max_bits))
    named = (distinct.join(groups, F.col("fp") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "fp")).select("fp", "first_id", "component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fp", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with, of each group of near-duplicates, only the document with the smallest id.

    Rows without an id stay, as do repeated rows of the id that is kept.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    surplus = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("surplus_id")).distinct()
    return docs.join(surplus, docs[id_col] == surplus["surplus_id"], "left_anti")
