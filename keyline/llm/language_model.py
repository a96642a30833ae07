"""Scores of texts under a smoothed word bigram model, run as a weighted backoff automaton.

Each word that the training texts hold is a state.  A state has an arc for each
word seen after it, weighted with the smoothed probability of the pair, and a
failure arc to the root, weighted with the share of probability that it leaves
to unseen words; the root has an arc for every word.  A text is scored in one
pass from left to right that carries the state and adds up log-probabilities.

The counts grow with the corpus, so no task holds the whole model: each block of
documents gets the part of the automaton that its own words can reach.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.shards import MULTIPLIER, SHARD_KEYS, settle_in_shards, text_bytes
from keyline.llm.text import lower_words

END = b"\n"  # ends each text and, as a state, begins it; no word holds a line feed
BLOCK_BYTES = 4_000_000  # the automaton of a block takes many times the memory of its texts
ADDED = 0.1
LEAST_BACKOFF = 0.5
SOFTENING = 1.0
ROOT = -1
HELD_WORDS = 1_000_000


def backoff_share(count: np.ndarray) -> np.ndarray:
    """The probability a state leaves to the root: all of it if unseen, half if seen very often."""
    return LEAST_BACKOFF + (1 - LEAST_BACKOFF) * SOFTENING / (count + SOFTENING)


class Block:
    """The words and word pairs of some texts as numbers, and their keys in the corpus counts."""

    def __init__(self, texts: pa.ChunkedArray, trained: np.ndarray) -> None:
        ids: dict[bytes, int] = {END: 0}
        self.texts = []
        for text in texts:
            tokens = lower_words(text.as_py())
            tokens.append(END)
            self.texts.append(np.fromiter((ids.setdefault(w, len(ids)) for w in tokens), np.int64, len(tokens)))
        self.n_words = len(ids)
        words = np.concatenate(self.texts)
        before = np.concatenate([[0], words[:-1]])  # each text follows an end, so each begins in that state
        self.pairs, at = np.unique(before * self.n_words + words, return_inverse=True)
        in_training = np.repeat(trained, [len(x) for x in self.texts])
        hashes = np.fromiter(map(xxh64_intdigest, ids), np.uint64, len(ids))
        first, second = np.divmod(self.pairs, self.n_words)
        mixed = (hashes[first] * MULTIPLIER + hashes[second]) * MULTIPLIER
        keys = np.concatenate([hashes | np.uint64(1), (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(1)])
        counts = np.concatenate([np.bincount(words[in_training], minlength=len(ids)),
                                 np.bincount(at[in_training], minlength=len(self.pairs))])
        self.order = np.argsort(keys)
        self.keys, self.counts = keys[self.order], counts[self.order].astype(np.uint32)

    def in_own_order(self, along_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values along the keys as those of the words and those of the pairs."""
        values = np.empty(len(self.order), np.int64)
        values[self.order] = along_keys
        return values[: self.n_words], values[self.n_words :]


def traverse(text: list[int], arcs: dict[int, float], failure: list[float], root: list[float],
             known: list[bool]) -> float:
    """The log-probability of a text: one step for each word, from the state the last one left."""
    total, state, n = 0.0, 0 if known[0] else ROOT, len(root)
    for word in text:
        weight = arcs.get(state * n + word) if state != ROOT else root[word]
        total += failure[state] + root[word] if weight is None else weight
        state = word if known[word] else ROOT
    return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of the tokens of all texts, sent on whenever many distinct ones are held."""
    seen: Counter[bytes] = Counter()

    def sent() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh64_intdigest, seen), np.uint64, len(seen)).view(np.int64)
        return pa.RecordBatch.from_pydict({"word": hashes, "n": pa.array(seen.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            seen.update(lower_words(text.as_py()))
            seen[END] += 1
            if len(seen) > HELD_WORDS:
                yield sent()
                seen.clear()
    yield sent()


def training_totals(texts: DataFrame) -> tuple[int, int]:
    """How many tokens the column ``text`` holds, ends included, and how many distinct ones."""
    words = texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    return total or 0, distinct


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts under a model of those for which ``training`` holds.

    Returns for each row ``doc_id``, ``trained``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the training texts hold), ``train_tokens`` and
    the log10 probabilities ``base_score`` by single words alone and ``score`` by
    the automaton.  Null and empty texts are an end alone.  Without training
    texts every token is as likely as any other.  No count is cut off.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("trained"))
    size = text_bytes(docs)
    blocks, shards = size // BLOCK_BYTES + 1, size // 8 // SHARD_KEYS + 1
    tokens, distinct = training_totals(docs.where("trained"))

    def block_of(table: pa.Table) -> Block:
        return Block(table["text"], table["trained"].to_numpy())

    def ask(table: pa.Table) -> list[np.ndarray]:
        block = block_of(table)
        return [block.keys, block.counts]

    def settle(keys: list, notes: list) -> list:
        _, group = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(group, np.concatenate([n[0] for n in notes])).astype(np.int64)
        return [[x] for x in np.split(counts[group], np.cumsum([len(k) for k in keys])[:-1])]

    def finish(table: pa.Table, answers: list) -> dict:
        block = block_of(table)
        count, pair_count = block.in_own_order(answers[0])
        base = (count + ADDED) / (tokens + ADDED * (distinct + 1))
        share = backoff_share(count)
        seen = np.flatnonzero(pair_count)
        first, second = np.divmod(block.pairs[seen], block.n_words)
        weights = (1 - share[first]) * pair_count[seen] / count[first] + share[first] * base[second]
        arcs = dict(zip(block.pairs[seen].tolist(), np.log10(weights).tolist()))
        root, failure, known = np.log10(base), np.log10(share).tolist(), (count > 0)
        as_lists = arcs, failure, root.tolist(), known.tolist()
        n = len(block.texts)
        return {"doc_id": table["doc_id"], "trained": table["trained"],
                "n_tokens": [len(x) for x in block.texts], "n_known": [int(known[x].sum()) for x in block.texts],
                "train_tokens": [tokens] * n, "base_score": [float(root[x].sum()) for x in block.texts],
                "score": [traverse(x.tolist(), *as_lists) for x in block.texts]}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return settle_in_shards(
        docs, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)), shards, ask, settle, finish, [np.uint32],
        [np.int64], f"doc_id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, "
                              "base_score double, score double")
