"""Phrases against direct counts over small made-up texts."""

import collections
import random
import re

import pytest

from keyline.llm import phrases
from tests.llm.documents import frame, odd_rows


def direct_phrases(rows, top: int, min_count: int) -> list[tuple]:
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    found = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = collections.Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                around[p[:2]], around[p[1:]] = max(around[p[:2]], a), max(around[p[1:]], a)
        best = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * around[p] < 50 * a:
                best.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(found)


def texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [*"abcdefghijklmnopqrstuvwxyz", "É", "e\x1cf", "Zz", "\U0001f600"]
    rows = []
    for k in range(150):
        text = "".join(rng.choice(words[: rng.choice([5, 30])]) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ",", " \x0b"])
                       for _ in range(rng.randint(0, 120)))
        rows.append((k, text + rng.choice(["", " new york city", " New York City hall", " san jose"]) * rng.randint(0, 4),
                     rng.choice(["en", "en", "de", None])))
    return [*rows, *odd_rows(), (900, "seldom said", "fr")]


@pytest.mark.parametrize("top, first_round", [(2000, None), (20, 1), (5, 7), (40, None)])
def test_phrases_equal_direct_counts(spark, top, first_round):
    rows = texts(top)
    got = phrases.strongest_phrases(frame(spark, rows).repartition(4), top=top, min_count=4, first_round=first_round)
    assert sorted(tuple(r) for r in got.collect()) == direct_phrases(rows, top, 4)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 3_000_000_023
    counts = spark.createDataFrame([("en", "x", l), ("en", "y", r), ("en", "x y", a)], phrases.COUNTS)
    assert phrases.scored(counts.where("phrase = 'x y'"), counts).first().score == 10**6 * a * a // (l * r)


def test_texts_without_phrases_give_no_rows(spark):
    assert phrases.strongest_phrases(frame(spark, [])).collect() == []
    assert phrases.strongest_phrases(frame(spark, [(1, None), (2, "once only")])).collect() == []


def test_tied_phrases_need_no_more_passes_over_the_texts(spark, monkeypatch):
    passes, count = [], phrases._count
    monkeypatch.setattr(phrases, "_count", lambda *args: passes.append(1) or count(*args))
    rows = [(4 * k + copy, f"left{k} right{k}", "en") for k in range(400) for copy in range(4)]
    got = phrases.strongest_phrases(frame(spark, rows), top=5, min_count=4)
    assert sorted(tuple(r) for r in got.collect()) == direct_phrases(rows, 5, 4)
    assert len(passes) == 2
