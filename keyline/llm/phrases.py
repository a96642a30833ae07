"""The strongest phrases of two and three words in each language.

A phrase scores by how often its words occur together, a, against how often its
two parts occur at all, l and r: a * a / (l * r) at its weakest cut.

Word pairs are counted first.  They bound what can grow from them: a triple x y z
occurs at most as often as x y and y z, so it scores at most f(x y) / f(x), and at
most f(y z) / f(z).  A language's bound is a phrase that the last one asked for should
not come after.  One pass over the texts then counts all triples that can come before
the bound, and those around the pairs that do.  If too few phrases come before it, the last
phrase asked for among all found is a bound that holds, so one more pass is enough however
many pairs tie.  Only where fewer phrases are found than asked for, the bound moves further down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.tables import written

TOP = 2000
MIN_COUNT = 10
SCALE = 1_000_000
CHUNK_BYTES = 8_000_000
BATCH_ROWS = 50_000  # counts that a task hands on at once
# 16 MB.  More pairs fill the array more densely, so that more triples are counted in vain; results stay the same.
MAX_BITS = 2 ** 27
BITS_PER_PAIR = 4  # of all pairs, few of which come into question
OPENS, CLOSES, LEADS = ROLES = ["opens", "closes", "leads"]
UNDETERMINED = "und"
COUNTS = "lang string, phrase string, n long"
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
Key = tuple[int, int, str]  # score, count and text of a phrase, which give its place in the order


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers into a list of distinct words; -1 stands between pieces."""
    joined = b"\n".join(x.as_py() for x in texts.cast(pa.binary()).drop_null()).lower().translate(BREAKS)
    words = pc.ascii_split_whitespace(pa.array([b". " + joined.replace(b".", b" . ") + b" ."], pa.large_string())).flatten()
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    return np.where(codes == coded.dictionary.index(".").as_py(), -1, codes), coded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """As Spark's ``xxhash64``."""
    return np.fromiter((xxh64_intdigest(w, 42) for w in words.to_pylist()), np.uint64, len(words))


def _counted(codes: list[np.ndarray], words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases made of the words in ``codes``, and how often each occurs."""
    size, (first, *others) = len(words), codes
    heads = [np.arange(size)]  # the words of each number in ``first``
    for column in others[:-1]:  # numbered anew, so that the products below stay within 64 bits
        known, first = np.unique(first * size + column, return_inverse=True)
        heads = [*(c[known // size] for c in heads), known % size]
    keys, counts = np.unique(first * size + others[-1] if others else first, return_counts=True)
    parts = [*(c[keys // size] for c in heads), keys % size] if others else [keys]
    return pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in parts), pa.scalar(" ", words.type)), counts


def _pairs(codes: np.ndarray, words: pa.Array) -> Iterator[tuple]:
    """Counts of all words and word pairs; under an empty phrase the number of words."""
    single = codes[codes >= 0]
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    yield pa.array([""], words.type), np.array([len(single)])
    yield _counted([single], words)
    yield _counted([codes[:-1][both], codes[1:][both]], words)


def _triples(codes: np.ndarray, words: pa.Array, lang: str, bits: np.ndarray) -> Iterator[tuple]:
    """Counts of the word triples that an opening and a closing pair make up, or that hold a leading pair."""
    hashes = word_hashes(words)[codes]
    pairs = (hashes[:-1] >> np.uint64(29)) ^ hashes[1:]

    def having(role: str) -> np.ndarray:
        bit = (pairs ^ np.uint64(xxh64_intdigest(f"{lang} {role}", 42))) & np.uint64(64 * len(bits) - 1)
        return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    leads = having(LEADS)
    found = (having(OPENS)[:-1] & having(CLOSES)[1:]) | leads[:-1] | leads[1:]
    found &= (codes[:-2] >= 0) & (codes[1:-1] >= 0) & (codes[2:] >= 0)
    yield _counted([codes[:-2][found], codes[1:-1][found], codes[2:][found]], words)


def _count(docs: DataFrame, wanted: tuple[set[str], np.ndarray] | None, min_count: int) -> DataFrame:
    """How often phrases occur: words and pairs, or the triples that ``wanted`` languages and bits of pairs name."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
            chunk = pa.array(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
            for k in chunk.unique():
                part = batch.filter(pc.equal(chunk, k))
                for lang in part["lang"].unique().to_pylist():
                    if shared.value and lang not in shared.value[0]:
                        continue
                    codes, words = split_words(part["text"].filter(pc.equal(part["lang"], lang)))
                    for phrases, counts in (_triples(codes, words, lang, shared.value[1]) if shared.value else _pairs(codes, words)):
                        found = pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(counts)), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
                            ["lang", "phrase", "n"])
                        yield from (found.slice(k, BATCH_ROWS) for k in range(0, len(counts), BATCH_ROWS))

    counts = docs.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _ratio(a: Column, b: Column, l: Column, r: Column) -> Column:
    """floor(SCALE * a * b / (l * r)), in decimals since the products can pass 64 bits."""
    wide = [x.cast("decimal(19,0)") for x in (a, b, l, r)]
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * wide[0] * wide[1], wide[2] * wide[3])


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, n) with ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                          F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    lowest = F.min(F.struct(_ratio(F.col("a"), F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("c")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "c.l", "c.r", "c.score")


def _before(score: Column, a: Column, phrase: Column) -> Column:
    """Whether a phrase like this comes no later than its language's ``bound``; without a bound, all do."""
    bound = F.col("bound")
    tied = (a > bound["a"]) | ((a == bound["a"]) & (phrase <= bound["phrase"]))
    return bound.isNull() | (score > bound["score"]) | ((score == bound["score"]) & tied)


def _with_roles(pairs: DataFrame, bounds: dict[str, Key | None]) -> DataFrame:
    """The pairs of the languages in ``bounds`` that can open or close a triple before the bound, or lead: come before it themselves."""
    table = pairs.sparkSession.createDataFrame(list(bounds.items()), "lang string, bound struct<score:long,a:long,phrase:string>")
    a, one = F.col("a"), F.lit(1)
    # A triple comes after its first two words in the order of bytes.  Nothing is known about its last two, so these take any place.
    is_role = {OPENS: _before(_ratio(a, one, F.col("l"), one), a, F.col("phrase")),
               CLOSES: _before(_ratio(a, one, F.col("r"), one), a, F.lit("")),
               LEADS: _before(F.col("score"), a, F.col("phrase"))}
    return pairs.join(F.broadcast(table), "lang").select(*pairs.columns, *[test.alias(role) for role, test in is_role.items()])


def _bits(pairs: DataFrame, n_bits: int) -> np.ndarray:
    """An array of ``n_bits`` bits with one set for each role of a pair."""
    first, second = (F.xxhash64(F.element_at(F.split("phrase", " "), k)) for k in (1, 2))
    roles = F.explode(F.array_compact(F.array(*[F.when(F.col(role), F.lit(role)) for role in ROLES])))
    bit = (F.shiftrightunsigned("first", 29).bitwiseXOR(F.col("second"))
           .bitwiseXOR(F.xxhash64(F.concat_ws(" ", "lang", "role"))).bitwiseAND(F.lit(n_bits - 1)))
    numbers = (pairs.select("lang", first.alias("first"), second.alias("second"), roles.alias("role")).select(bit.alias("bit"))
               .groupBy(F.shiftright("bit", 6).alias("at"))
               .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.expr("int(bit & 63)"))).alias("number")).toArrow())
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[numbers["at"].to_numpy()] = numbers["number"].to_numpy().view(np.uint64)
    return bits


def _best(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _last(ranked: DataFrame, rank: int) -> dict[str, Key]:
    """The phrase at ``rank`` of each language that has so many."""
    return {r.lang: (r.score, r.a, r.phrase) for r in ranked.where(F.col("rank") == rank).collect()}


def _place(key: Key) -> tuple[int, int, bytes]:
    return -key[0], -key[1], key[2].encode()


def strongest_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP,
                      min_count: int = MIN_COUNT, share: float = 0.5, first_round: int | None = None) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's ``top`` phrases.

    Texts are compared without regard to A-Z in upper or lower case and cut into
    pieces at ``. , ; : ! ?`` and line ends; phrases lie within a piece.  ``a`` counts the
    phrase, ``l`` and ``r`` its parts at the cut that scores lowest (the first such), ``n`` all
    words of the language, and ``score`` is floor(1000000 * a * a / (l * r)).  A phrase
    needs ``min_count`` occurrences, and goes if a longer one around it has at least ``share``
    of them.  Ties are ordered by ``a``, then by the phrase's bytes.

    Texts without a language are those of ``und``; null texts are empty; repeated rows
    count each time.  A language without frequent phrases has no rows.  ``first_round``
    is the place of the pair that is each language's first bound; results don't depend on it.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).alias("text"))
    counts = written(_count(docs, None, min_count), "phrase-counts")
    pairs = written(scored(counts.where(F.col("phrase").contains(" ")), counts), "word-pairs")
    n_bits = min(MAX_BITS, max(64, 1 << (BITS_PER_PAIR * pairs.count()).bit_length()))
    place, settled = first_round or 2 * top, []
    bounds: dict[str, Key | None] = dict.fromkeys(r.lang for r in pairs.select("lang").distinct().collect())
    bounds |= _last(_best(pairs, place), place)
    while bounds:
        known = _with_roles(pairs, bounds)
        triples = written(scored(_count(docs, (set(bounds), _bits(known, n_bits)), min_count).where("phrase <> ''"), counts),
                          "word-triples")
        words = F.split("phrase", " ")
        inside = triples.select("lang", F.explode(F.array(*[F.array_join(F.slice(words, k, 2), " ") for k in (1, 2)])).alias("phrase"),
                                F.col("a").alias("around")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        kept = (known.where(LEADS).join(inside, ["lang", "phrase"], "left")
                .where(F.col("around").isNull() | (F.col("around") < F.lit(share) * F.col("a"))))
        best = written(_best(kept.select(triples.columns).unionAll(triples), top), "best-phrases")
        last = _last(best, top)
        # All phrases up to the bound are known, so a language is settled if enough of them are.
        done = [lang for lang, bound in bounds.items() if bound is None or lang in last and _place(last[lang]) <= _place(bound)]
        settled.append(best.where(F.col("lang").isin(done)))
        place *= 8
        left = bounds.keys() - set(done)
        deeper = _last(_best(pairs.where(F.col("lang").isin(list(left - last.keys()))), place), place) if left - last.keys() else {}
        bounds = {lang: last.get(lang, deeper.get(lang)) for lang in left}
    if not settled:
        settled = [_best(pairs, top)]  # no pairs, no phrases
    total = counts.where("phrase = ''").select("lang", "n")
    return reduce(DataFrame.unionAll, settled).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
