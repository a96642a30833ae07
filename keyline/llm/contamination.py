"""Benchmark decontamination: passages of test items found in training documents.

The normalised word windows of the benchmark form a hash set that every task
holds: an array of bits, some of them set for each window.  Each document's windows
are looked up where the text lies, so no text is shuffled: first by a hash of three
of their words, which rules out nearly all of them cheaply, then by the hash of the
whole window.  The few hits carry their words along and are verified by an equality
join with the windows themselves.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import written

WINDOW = 13
BITS_PER_WINDOW = 64
# 16 MB.  A benchmark of more than two million windows fills the array more densely, so that more
# windows of the documents go to the join that verifies them; results stay the same.
MAX_BITS = 2 ** 27
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of letters and digits, A-Z lower-cased; every character beyond ASCII belongs to a word."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, NOT_A_WORD), lambda w: w != "")


def _sample(words: Column, start: Column | int, width: int) -> Column:
    """A hash of the first, middle and last word of a window; ``start`` counts from 0."""
    return F.xxhash64(*(words[start + k] for k in (0, width // 2, width - 1)))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``window_text``, its ``width`` in words and the ``items`` that hold it.

    An item of fewer words than ``window``, but not none, is one window.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), normal_words(F.col(text_col)).alias("w"))
    words = words.where(F.size("w") > 0).withColumn("width", F.least(F.size("w"), F.lit(window)))
    return (words.select("item", "width", F.explode(
        F.transform(F.sequence(F.lit(1), F.size("w") - F.col("width") + 1),
                    lambda i: F.array_join(F.slice("w", i, F.col("width")), " "))).alias("window_text"))
        .groupBy("window_text", "width").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _bit(hashed: Column, n_bits: int) -> Column:
    return hashed.bitwiseAND(F.lit(n_bits - 1))


def hash_set(known: DataFrame, max_bits: int = MAX_BITS) -> tuple[Column, int]:
    """The windows ``known`` as one array of 64-bit numbers, and how many bits it has.

    Each window sets a bit for its ``_sample`` and two for its whole hash.
    """
    n_bits = min(max_bits, max(64, 1 << (BITS_PER_WINDOW * known.count()).bit_length()))
    tokens = F.split("window_text", " ")
    sample = F.xxhash64(tokens[0], tokens[F.floor(F.col("width") / 2).cast("int")], tokens[F.col("width") - 1])
    whole = F.xxhash64(tokens)
    bits = known.select(F.explode(F.array(*[_bit(h, n_bits) for h in (sample, whole, F.shiftright(whole, 32))])).alias("bit"))
    one = F.lit(1).cast("long")
    numbers = bits.select(F.shiftright("bit", 6).alias("at"), F.call_function("shiftleft", one, F.expr("int(bit & 63)")).alias("number"))
    zeros = known.sparkSession.range(n_bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("number"))
    numbers = numbers.unionByName(zeros).groupBy("at").agg(F.bit_or("number").alias("number"))
    in_order = F.sort_array(F.collect_list(F.struct("at", "number")))
    return numbers.agg(F.transform(in_order, lambda n: n["number"]).alias("bits")).scalar(), n_bits


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and the ``items`` found in it.

    ``n_hit`` counts the words inside any occurrence of a benchmark window.
    Null and empty texts have no words and no hits; with an empty benchmark
    nothing is hit.  Items without an id count as hits but name no item.
    ``max_bits``, a power of two from 64, bounds the hash set that every task holds.
    """
    known = written(benchmark_windows(items, item_id_col, item_text_col, window), "benchmark-windows")
    widths = [row.width for row in known.select("width").distinct().collect()]  # at most ``window`` numbers
    held, n_bits = hash_set(known, max_bits)

    def is_set(bits: Column, hashed: Column) -> Column:
        bit = _bit(hashed, n_bits)
        number = F.get(bits, F.shiftright(bit, 6).cast("int"))
        return F.call_function("getbit", number, bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    def occurrences(words: Column, bits: Column, width: int) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(
            F.array().cast("array<int>"))
        starts = F.filter(starts, lambda i: is_set(bits, _sample(words, i - 1, width)))
        starts = F.filter(starts, lambda i: is_set(bits, F.xxhash64(F.slice(words, i, width)))
                          & is_set(bits, F.shiftright(F.xxhash64(F.slice(words, i, width)), 32)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(width).alias("width"), F.array_join(F.slice(words, i, width), " ").alias("found")))

    none = F.array().cast("array<struct<at:int,width:int,found:string>>")
    # A one-element array binds the words to a name, so that they are split once and not for each window.
    bound = F.array(F.struct(normal_words(F.col("text")).alias("words"), F.col("known_bits").alias("bits")))
    scanned = F.transform(bound, lambda b: F.struct(
        F.size(b["words"]).cast("long").alias("n_words"),
        reduce(lambda x, y: F.concat(x, y), (occurrences(b["words"], b["bits"], k) for k in sorted(widths)), none)
        .alias("hits")))[0]
    # The optimiser merges the two projections: the set is used in place and never becomes part of a row.
    hits = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), held.alias("known_bits"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", scanned.alias("s"))
            .select("row", "doc_id", "s.n_words", F.explode_outer("s.hits").alias("hit"))
            .select("row", "doc_id", "n_words", "hit.*"))
    checked = hits.join(known.select("window_text", "items"), F.col("found") == F.col("window_text"), "left")
    span = F.when(F.col("window_text").isNotNull(), F.struct("at", "width"))
    return (checked.groupBy("row", "doc_id", "n_words")
            .agg(F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", "n_words",
                    F.size(F.array_distinct(F.flatten(F.transform(
                        "spans", lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))).cast("long").alias("n_hit"),
                    F.sort_array(F.array_distinct(F.flatten("items"))).alias("items")))


def contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a scanned document's words are benchmark text."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are ``contaminated``; rows without an id stay."""
    bad = (find_passages(docs, items, id_col, text_col).where(contaminated())
           .select(F.col("doc_id").alias("bad_id")).distinct())
    return docs.join(bad, docs[id_col] == bad["bad_id"], "left_anti")
