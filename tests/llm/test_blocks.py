"""Operators that count over the corpus in blocks and shards, against direct versions."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.llm import language_model, lines, passages, shards
from tests.llm.documents import frame, odd_rows


@pytest.fixture(params=["one block", "many blocks"])
def sizes(request, monkeypatch):
    """The same results are expected of one block and of many."""
    if request.param == "many blocks":
        for module in (lines, passages, language_model):
            monkeypatch.setattr(module, "BLOCK_BYTES", 5_000)
            monkeypatch.setattr(module, "SHARD_KEYS", 400)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_arrays_survive_packing():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64))
    assert (shards.unpack_keys(shards.pack_keys(keys)) == keys).all()
    counts = np.arange(-5, 5, dtype=np.int64)
    assert (shards.unpack(shards.pack(counts), np.int64) == counts).all()
    assert len(shards.unpack(shards.pack(counts[:0]), np.int64)) == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64))
    assert sorted(lines.PerfectHash(keys).slots(keys)) == list(range(len(keys)))
    index = lines.LineIndex(keys, keys + np.uint64(1), np.full(len(keys), 3), np.arange(len(keys)))
    counts, keepers = index.probe(keys, keys + np.uint64(1))
    assert (counts == 3).all() and (keepers == np.arange(len(keys))).all()
    strangers = keys ^ np.uint64(0x5555)
    assert (index.probe(strangers, strangers + np.uint64(1))[0] == 0).all()


def test_shared_lines_stay_in_the_largest_id_only(spark, sizes):
    rows = odd_rows()
    got = lines.drop_shared_lines(frame(spark, rows)).select("doc_id", "n_lines", "n_dropped", "text", "rest.copies")
    holders = collections.defaultdict(set)
    first = -1  # stands for the missing id, the smallest
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(" \t\n\v\f\r"))].add(first if doc_id is None else doc_id)
    want = []
    for doc_id, text, *_ in rows:
        every, kept = (text or "").split("\n"), []
        for line in every:
            key = lower(line.strip(" \t\n\v\f\r"))
            keeper = max(holders[key]) == (first if doc_id is None else doc_id)
            if len(key) < 40 or len(holders[key]) < 5 or keeper:
                kept.append(line)
        want.append((doc_id, len(every), len(every) - len(kept), "\n".join(kept), 7))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(row[2] for row in want) > 10


def test_repeated_passages_stay_where_they_start_first(spark, sizes):
    rows = odd_rows()
    got = passages.drop_repeated_passages(frame(spark, rows))
    seen, want = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(row[2] for row in want) > 100


def test_scores_follow_from_counts_of_words_and_pairs(spark, sizes):
    rows = odd_rows()
    got = language_model.score_texts(frame(spark, rows), F.col("doc_id") % 4 != 0).collect()
    texts = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", lower(r[1] or "")), "\n"]) for r in rows]
    trained = [["\n", *t] for doc_id, t in texts if doc_id is not None and doc_id % 4]
    words = collections.Counter(w for t in trained for w in t[1:])
    pairs = collections.Counter(p for t in trained for p in zip(t, t[1:]))
    total, distinct = sum(words.values()), len(words)
    base = lambda w: (words[w] + 0.1) / (total + 0.1 * (distinct + 1))

    def smoothed(before, word):
        if not words[before]:
            return base(word)
        share = language_model.backoff_share(words[before])
        return (1 - share) * pairs[before, word] / words[before] + share * base(word)

    want = sorted(((doc_id, len(t), sum(words[w] > 0 for w in t), total, round(sum(math.log10(base(w)) for w in t), 6),
                    round(sum(math.log10(smoothed(*p)) for p in zip(["\n", *t], t)), 6)) for doc_id, t in texts), key=str)
    have = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                   for r in got), key=str)
    assert [r[:4] for r in have] == [r[:4] for r in want]
    for a, b in zip(have, want):
        assert a[4:] == pytest.approx(b[4:], abs=1e-5)


def test_probabilities_of_all_next_words_add_up_to_one():
    counts, share = np.array([3, 1]), float(language_model.backoff_share(np.array(4)))
    assert (1 - share) * counts.sum() / 4 + share == pytest.approx(1)


@pytest.mark.parametrize("run", [lines.drop_shared_lines, passages.drop_repeated_passages,
                                 lambda d: language_model.score_texts(d, F.lit(True))])
def test_an_empty_table_stays_empty(spark, run):
    assert run(frame(spark, [])).collect() == []
