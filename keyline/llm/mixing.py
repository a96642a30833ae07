"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, and each of its documents the same
expected number of copies.  The fractional part of that number is rounded
dependently: two documents of a source exchange probability mass at random,
keeping its sum in words, until one of them is settled at 0 or 1; the other
meets the next.  Blocks of documents are settled independently and pass one open
document on to the next level, until each source has one left.  A source's
words so miss its target by at most that last document.  Everything runs as
Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.tables import written
from keyline.llm.text import word_count

WEIGHTS = (5, 2, 1)
BLOCK = 128
UNIT = "struct<mass:double,doc_id:{id},size:bigint,p:double>"
SETTLED = "array<struct<doc_id:{id},size:bigint,extra:int>>"


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_copies: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``n``, ``source_size`` and ``target`` for the rows ``source``, ``size``.

    The sources, in code point order with null last, take ``weights`` in turn
    and share ``total_share`` of all words by them.  No target exceeds
    ``max_copies`` times its source; what that leaves is shared by the others.
    The targets are then a common level times the weight, up to that bound, and
    the level is the largest that any set of full sources allows.  Works on
    one row for each source.
    """
    if total_share > max_copies:
        raise ValueError("the sources can't hold that many words")
    totals = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights) + 1
    most = max_copies * F.col("source_size")
    everything = Window.partitionBy()
    fuller = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("fills_at", most / F.col("weight")).withColumn("level", left / weight_left)
            .withColumn("target", F.least(most, F.max("level").over(everything) * F.col("weight")))
            .select("source", "n", "source_size", "target"))


def _coin(*cols: Column) -> Column:
    """A number from 0 to 1 that only depends on ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(2**52)) / 2.0**52


def _settle(units: Column, id_type: str) -> Column:
    """Let the units of a block meet in order; gives the ``open`` one left and those ``done``."""
    done_type = SETTLED.format(id=id_type)

    def result(unit: Column, extra: int) -> Column:
        return F.array(F.struct(unit["doc_id"].alias("doc_id"), unit["size"].alias("size"),
                                F.lit(extra).alias("extra"))).cast(done_type)

    def moved(unit: Column, mass: Column) -> Column:
        return F.struct(unit["mass"].alias("mass"), unit["doc_id"].alias("doc_id"), unit["size"].alias("size"),
                        (unit["p"] + mass / unit["mass"]).alias("p")).cast(UNIT.format(id=id_type))

    def meet(state: Column, b: Column) -> Column:
        a = state["open"]
        a_fills, b_empties = (1 - a["p"]) * a["mass"], b["p"] * b["mass"]
        a_empties, b_fills = a["p"] * a["mass"], (1 - b["p"]) * b["mass"]
        up, down = F.least(a_fills, b_empties), F.least(a_empties, b_fills)
        gains = _coin(a["doc_id"], a["size"], b["doc_id"], b["size"]) * (up + down) < down

        def then(left: Column, unit: Column, extra: int) -> Column:
            return F.struct(left.alias("open"), F.concat(state["done"], result(unit, extra)).alias("done"))

        return (F.when(gains & (a_fills <= b_empties), then(moved(b, -a_fills), a, 1))
                .when(gains, then(moved(a, b_empties), b, 0))
                .when(a_empties <= b_fills, then(moved(b, a_empties), a, 0))
                .otherwise(then(moved(a, -b_fills), b, 1)))

    start = F.struct(units[0].alias("open"), F.array().cast(done_type).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, meet)


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           total_share: float = 1.5, max_copies: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and ``taken``, the words of all copies.

    One row per input row.  Rows that repeat an id, source and size are rounded
    together and get equal copies.  Texts without a word take part with size 0
    and are never rounded up.  The same table always gives the same mix.
    """
    sizes = written(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")), "mix")
    id_type = sizes.schema["doc_id"].dataType.simpleString()
    targets = written(source_targets(sizes, total_share, max_copies, weights), "mix")
    units = sizes.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (units.join(F.broadcast(targets) if _few(targets) else targets,
                        units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("expected", expected))

    unit = F.struct((F.col("size") * F.col("rows")).cast("double").alias("mass"), "doc_id", "size",
                    (F.col("expected") - F.floor("expected")).alias("p")).cast(UNIT.format(id=id_type))
    left = units.where("size > 0").select("source", "n", unit.alias("unit"))
    most = targets.agg(F.max("n")).first()[0] or 0
    settled = []
    while True:  # each level leaves one unit of every block
        blocks = F.ceil(F.col("n") / BLOCK)
        met = (left.withColumn("block", F.pmod(F.xxhash64("unit.doc_id", "unit.size"), blocks))
               .groupBy("source", "block").agg(F.max(blocks).alias("n"),
                                               F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
               .select("source", "n", _settle(F.col("units"), id_type).alias("met")))
        met = written(met.select("source", "n", "met.open", "met.done"), "mix")
        settled.append(met.select("source", F.explode("done").alias("done")).select("source", "done.*"))
        left, most = met.select("source", "n", F.col("open").alias("unit")), -(-most // BLOCK)
        if most <= 1:
            break
    last = (_coin(F.col("unit.doc_id"), F.col("unit.size")) < F.col("unit.p")).cast("int")
    settled.append(left.select("source", "unit.doc_id", "unit.size", last.alias("extra")))
    extras = reduce(DataFrame.unionAll, settled).select(
        F.struct("source", "doc_id", "size").alias("key"), "extra")
    return (units.withColumn("key", F.struct("source", "doc_id", "size"))
            .join(extras, "key", "left")
            .withColumn("copies", F.floor("expected") + F.coalesce("extra", F.lit(0)))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _few(targets: DataFrame, most: int = 100_000) -> bool:
    """Whether a table with one row for each source is small enough for every task to hold."""
    return targets.count() <= most


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **shares) -> DataFrame:
    """The documents that the mix takes, with their columns and ``copies``, how often each is repeated.

    A column of that name in ``docs`` is replaced.
    """
    taken = (copies(docs, id_col, text_col, source_col, **shares).where("copies > 0")
             .select(F.struct("source", "doc_id", "size").alias("mix_key"), "copies").distinct())
    # The key is a column of its own: as part of the join it would be computed at each comparison of a sort.
    key = F.struct(F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"),
                   word_count(F.col(text_col)).alias("size"))
    keyed = docs.select(key.alias("mix_key"), F.struct(*docs.columns).alias("doc"))
    return keyed.join(taken, "mix_key").select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"), "copies")
