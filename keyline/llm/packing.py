"""Packing of documents into training sequences of a fixed number of tokens.

A document fills whole sequences first; what is left of it is its tail.  Tails
are placed longest first, each into the shortest pack with room for it.  This
runs on the number of tails of each length: all packs that hold the same lengths
are one pattern with a count, so the work doesn't grow with the documents.  A
tail finds its pack by its rank among the tails of its length.

Packs that stay too empty are given up.  Their tails are laid end to end and cut
where a sequence ends, and the last of them fills sequences whose lengths are
powers of two, so that hardly anything is padded whatever the lengths.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.shards import pack, unpack
from keyline.llm.tables import written
from keyline.operators.joins import checked_broadcast

SIZE = 2048
MAX_PADDING = 0.001
CHUNK_BYTES = 8_000_000
WORDS_AT_ONCE = 20_000
KNOWN_WORDS = 2_000_000  # that a Python worker remembers
RANK_BITS = 48  # a tail's length and rank share one number
PART_BITS = 33  # so do a table part and a full sequence's number in it


def patterns(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many packs hold which lengths, for ``counts[n]`` pieces of each length n below ``size``."""
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []
    made = 0
    for length in range(size - 1, 0, -1):
        left = int(counts[length])
        while left:
            if packs and -packs[0][0] >= length:
                room, _, n, lengths = heapq.heappop(packs)
                grown = min(n, left)
                changed = [(room + length, grown, (*lengths, length)), (room, n - grown, lengths)]
                left -= grown
            else:
                each = size // length
                changed = [(each * length - size, left // each, (length,) * each),
                           (left % each * length - size, int(left % each > 0), (length,) * (left % each))]
                left = 0
            for room, n, lengths in changed:
                if n:
                    made += 1
                    heapq.heappush(packs, (room, made, n, lengths))
    return [(n, lengths) for _, _, n, lengths in packs]


class Plan:
    """The place of every tail, given its length and its rank among the tails of that length."""

    def __init__(self, counts: np.ndarray, size: int, max_padding: float) -> None:
        budget = max_padding * float((counts * np.arange(size)).sum())
        taken, slots, sequence = np.zeros(size, np.int64), [], 0
        for n, lengths in sorted(patterns(counts, size), key=lambda p: (size - sum(p[1]), p)):
            budget -= n * (size - sum(lengths))
            if budget < 0:
                break
            offset = 0
            for length in lengths:
                slots.append(((length << RANK_BITS) + int(taken[length]), sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        table = np.array(sorted(slots), np.int64).reshape(-1, 3)
        self.size, self.taken = size, taken
        self.firsts, self.sequences, self.offsets = table[:, 0], table[:, 1], table[:, 2]
        loose = (counts - taken) * np.arange(size)
        self.base, self.first_loose = np.cumsum(loose) - loose, sequence
        self.full, rest = divmod(int(loose.sum()), size)
        powers = [1 << b for b in reversed(range(size.bit_length())) if rest >> b & 1]
        self.ends = self.full * size + np.cumsum([0, *powers])
        self.next_sequence = sequence + self.full + len(powers)

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Start in the tail, length, sequence and offset of each piece of a tail."""
        if rank < self.taken[length]:
            key = (length << RANK_BITS) + rank
            k = int(np.searchsorted(self.firsts, key, "right")) - 1
            yield 0, length, int(self.sequences[k]) + key - int(self.firsts[k]), int(self.offsets[k])
            return
        begin = at = int(self.base[length]) + (rank - int(self.taken[length])) * length
        while at < begin + length:
            if at < self.full * self.size:
                k = at // self.size
                start, end = k * self.size, (k + 1) * self.size
            else:
                k = int(np.searchsorted(self.ends, at, "right"))
                start, end = int(self.ends[k - 1]), int(self.ends[k])
                k += self.full - 1
            stop = min(end, begin + length)
            yield at - begin, stop - at, self.first_loose + k, at - start
            at = stop


class WordEncoder:
    """Token ids of texts, for tokenizers that never look across white space: each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = _tokenizer(tokenizer_file)
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All known ids, and where each word's begin and how many they are."""
        found = pc.index_in(words, self.words)
        new = words.filter(found.is_null())
        each = []
        for k in range(0, len(new), WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(new[k : k + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)
            each += [np.array(x.ids, np.uint32) for x in some]
        ids = np.concatenate([self.ids, *each])
        sizes = np.concatenate([self.sizes, np.array([len(x) for x in each], np.int64)])
        at = found.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(new))
        if len(sizes) <= KNOWN_WORDS:
            self.words, self.ids, self.sizes = pa.concat_arrays([self.words, new]), ids, sizes
        return ids, (np.cumsum(sizes) - sizes)[at], sizes[at]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, starts, sizes = self._of_words(coded.dictionary)
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        flat = ids[np.repeat(starts[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        word_bounds = words.offsets.to_numpy()
        bounds = ends[word_bounds - word_bounds[0]]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


class TextEncoder:
    """Token ids of whole texts, for any tokenizer."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = _tokenizer(tokenizer_file)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]


def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file)


@cache
def encoder(tokenizer_file: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One encoder for all tasks of a Python worker, so that it keeps the words it knows."""
    return (WordEncoder if by_word else TextEncoder)(tokenizer_file)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``CHUNK_BYTES`` of text."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield batch.slice(a, b - a)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, size: int, by_word: bool) -> DataFrame:
    """Each document's packed ids, its tail's length and rank in its table part, and the full sequences before it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_file, by_word), TaskContext.get().partitionId()
        ranks, full = np.zeros(size, np.int64), 0
        for chunk in (c for batch in batches for c in _chunks(batch)):
            rows = []
            for ids in encode(chunk["text"].cast(pa.large_string()).fill_null("")):
                ids = np.append(ids, np.uint32(end_id))
                sequences, tail = divmod(len(ids), size)
                rows.append((pack(ids), tail, int(ranks[tail]), full))
                ranks[tail] += 1
                full += sequences
            columns = [list(c) for c in zip(*rows)] or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(columns[0], pa.binary()), pa.array([part] * len(rows), pa.int32()),
                 pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["doc_id", "ids", "part", "tail", "rank", "full"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, ids binary, part int, tail int, rank long, full long")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SIZE, max_padding: float = MAX_PADDING, by_word: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` of each piece.

    A document is its tokens and ``end_id``.  Its pieces cover it without overlap, and
    the pieces of a sequence lie there without gaps.  At most ``max_padding`` of all
    tokens is padded, sequences that are shorter by design not counted: they hold a
    power of two.  ``ids`` are little-endian unsigned 32-bit numbers.

    Null and empty texts are documents of ``end_id`` alone.  Every row is a
    document, also if it repeats an id or has none; other columns are left out.
    An empty table has no pieces.  ``by_word`` encodes each distinct word once, which
    gives the same ids if the tokenizer never looks across white space.  Which
    documents share a sequence depends on how Spark splits the table.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tokens = written(tokenized(docs, tokenizer_file, end_id, size, by_word), "tokens")
    groups = tokens.groupBy("part", "tail").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = written(groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "tails")
    counts = np.zeros(size, np.int64)
    for row in groups.groupBy("tail").agg(F.sum("n").alias("n")).collect():  # one row for each length below size
        counts[row.tail] = row.n
    counts[0] = 0
    plan = Plan(counts, size, max_padding)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                yield _pieces(batch.slice(a, 1000), plan)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ranked = tokens.join(checked_broadcast(groups.drop("n")), ["part", "tail"])
    return ranked.select("doc_id", "ids", "part", "tail", (F.col("before") + F.col("rank")).alias("rank"), "full").mapInArrow(
        place, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(rows: pa.RecordBatch, plan: Plan) -> pa.RecordBatch:
    owners, found, parts = [], [], []
    columns = (rows[c].to_pylist() for c in ("ids", "part", "tail", "rank", "full"))
    for k, (packed, part, tail, rank, full) in enumerate(zip(*columns)):
        ids = unpack(packed, np.uint32)
        begin, first = len(ids) - tail, plan.next_sequence + (part << PART_BITS) + full
        pieces = [(n * plan.size, plan.size, first + n, 0) for n in range(begin // plan.size)]
        if tail:
            pieces += [(begin + start, *rest) for start, *rest in plan.place(tail, rank)]
        for start, length, sequence, offset in pieces:
            owners.append(k)
            parts.append(ids[start : start + length].astype("<u4").tobytes())
            found.append((start, length, len(ids), sequence, offset))
    numbers = np.array(found, np.int64).reshape(-1, 5).T
    start, length, total, sequence, offset = (pa.array(c) for c in numbers)
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].take(pa.array(owners, pa.int64())), start, length, pa.array(parts, pa.binary()), total, sequence, offset],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
