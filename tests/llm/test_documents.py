"""Language, quality, personal data, near-duplicates, benchmark text and mixing on small made-up rows."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from keyline.llm import contamination, language, mixing, private_data, quality, simhash
from keyline.llm.components import connected_components
from tests.llm.documents import frame, odd_rows, sentence


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, 60, lang), lang) for k, lang in enumerate(["en", "de"] * 40)]
    profiles = language.learn_profiles(frame(spark, rows[:60]))
    got = frame(spark, rows[60:]).select("lang", language.identify(F.col("text"), profiles).alias("r")).collect()
    assert all(r.lang == r.r.lang and 0 < r.r.score <= 1 for r in got)


def test_texts_without_letters_are_undetermined(spark):
    profiles = language.learn_profiles(frame(spark, odd_rows()))
    assert [profiles.nearest(x) for x in (None, "", " 12 ² !")] == [("und", 0.0)] * 3
    assert language.learn_profiles(frame(spark, [])).nearest("word") == ("und", 0.0)


def test_quality_measures_match_direct_counts():
    for _, text, *_ in odd_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.measure(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                         len(lines) - len(set(lines)), len(repeated))


def test_a_bad_host_condemns_its_documents_and_a_small_one_does_not(spark):
    rng = random.Random(4)
    good = [(k, sentence(rng, 50), "en", f"h{k % 5}") for k in range(100)]
    bad = [(200 + k, "short", "en", "bad") for k in range(99)] + [(299, sentence(rng, 50), "en", "bad")]
    small = [(300, "short", "en", "small"), (301, sentence(rng, 50), "en", "small"), (302, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality.judge(frame(spark, good + bad + small)).collect()}
    assert all(kept[k] for k in range(100)) and not kept[299] and kept[301] and not kept[300] and not kept[302]
    assert quality.judge(frame(spark, [])).count() == 0


# The addresses and numbers below are made up for these tests.
PRIVATE = ("Write to a.b@mail.example.com_c@x.org or @no. Host 10.0.0.255 not 10.0.0.256 or 1.2.3. Card 4111 1111 1111 1111, "
           "not 4111 1111 1111 1112. Call +1 (555) 010-9999 or phone 555-010-1234.")


def test_strict_patterns_find_personal_data():
    found = [(kind, PRIVATE[a:b]) for kind, a, b in private_data.strict_spans(PRIVATE)]
    assert found == [("email", "a.b@mail.example.com"), ("email", "_c@x.org"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert private_data.strict_spans("a@" * 50_000 + "7" * 100_000) == []


def test_votes_add_spans_and_keep_the_strict_ones(spark):
    rows = [(k, f"{PRIVATE} {k}") for k in range(30)] + [(99, None), (100, ""), (None, "x")]
    got = {r.doc_id: r.spans for r in private_data.find_private(frame(spark, rows)).collect()}
    texts = {PRIVATE[s.start : s.end]: s.strict for s in got[0]}
    assert sum(texts.values()) == 5 and texts.get("555-010-1234") is False
    assert [(private_data.KINDS.index(s.kind), s.start) for s in got[0]] == sorted(
        (private_data.KINDS.index(s.kind), s.start) for s in got[0])
    assert got[99] == got[100] == got[None] == []


def _near_groups(texts: dict) -> dict:
    prints = {k: simhash.fingerprint(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("max_bucket", [500, 2])
def test_near_duplicates_are_the_components_of_all_close_pairs(spark, monkeypatch, max_bucket):
    monkeypatch.setattr(simhash.links, "__defaults__", (max_bucket,))
    rng = random.Random(5)
    base, texts = sentence(rng, 300).split(), {}
    for k in range(25):
        words = list(base)
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "changed"
        texts[k] = " ".join(words)
    texts |= {30 + k: sentence(rng, 40) for k in range(10)} | {50: None, 51: "", 52: " \n", 53: "one two"}
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, list(texts.items()))).collect()}
    assert got == _near_groups(texts)
    kept = simhash.drop_near_duplicates(frame(spark, list(texts.items())))
    assert {r.doc_id for r in kept.collect()} == set(got.values())


def test_components_of_long_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [contamination.MAX_BITS, 64])
def test_benchmark_passages_are_found_word_by_word(spark, max_bits):
    rng = random.Random(6)
    items = [(k, sentence(rng, n)) for k, n in enumerate([40, 20, 13, 4, 0])] + [(9, None), (None, sentence(rng, 20))]
    docs = odd_rows() + [(200, f"{sentence(rng, 30)} {items[0][1].upper()}, {items[3][1]}!"),
                         (201, " ".join(items[0][1].split()[:12])), (202, "\n".join(items[1][1].split()[3:18])),
                         (203, items[-1][1])]
    got = contamination.find_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"),
                                      max_bits=max_bits)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, bool(w))):
            windows[tuple(w[k : k + 13])].add(item)
    want = []
    for doc_id, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for width in {len(x) for x in windows}:
            for k in range(len(w) - width + 1):
                if tuple(w[k : k + width]) in windows:
                    hit.update(range(k, k + width))
                    found |= windows[tuple(w[k : k + width])] - {None}
        want.append((doc_id, len(w), len(hit), sorted(map(str, found))))
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()))) == sorted(map(str, want))


def test_an_empty_benchmark_hits_nothing(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(frame(spark, odd_rows()), none).where("n_hit > 0").count() == 0


def test_sources_share_the_mix_by_weight_up_to_their_bound(spark):
    sizes = [("a", 1000), ("b", 4000), ("c", 4000), ("d", 100), (None, 900)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, size long")).collect()}
    weights, full, total = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}, 15_000.0
    while True:  # share, stop the sources above their bound, share the rest again
        open_ = {s: w for s, w in weights.items() if s not in full}
        share = {s: (total - sum(full.values())) * w / sum(open_.values()) for s, w in open_.items()}
        above = {s: 2.0 * dict(sizes)[s] for s in share if share[s] > 2 * dict(sizes)[s]}
        if not above:
            break
        full |= above
    assert got == pytest.approx(full | share)


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(7)
    rows = odd_rows() + [(1000 + k, sentence(rng, rng.randint(1, 60)), "en", f"s{k % 3}") for k in range(600)]
    docs = frame(spark, rows)
    got = mixing.copies(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r["size"] for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
    again = mixing.copies(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixing.mix(frame(spark, rows).drop("copies"))
    assert mixed.agg(F.sum("copies")).first()[0] >= sum(r.copies for r in got if r["size"])
    assert mixing.copies(frame(spark, [])).count() == 0


def test_fingerprints_have_the_majority_of_each_bit():
    from xxhash import xxh64_intdigest
    text = "One two\tthree four FIVE two three four five"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want and simhash.fingerprint(" ") == 0
