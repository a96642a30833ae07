"""The corpus pipeline on small made-up tables, each stage's decision and odd rows included."""

import random

import corpus_pipeline
from tests.llm.documents import odd_rows, sentence

# Besides the columns that stages use, names that they could use for themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, none int, copies int, found string, "
          "surplus_id long, bad_id long, mix_key int")


def _saved(spark, folder, rows, items):
    full = [(*row, *[None] * (4 - len(row)), len(row[1] or ""), 1, 2, "x", 3, 4, 5) for row in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_and_clean_documents_stay(spark, scratch):
    rng = random.Random(11)
    item, copied, line = sentence(rng, 60), sentence(rng, 200), sentence(rng, 20)
    clean = [(k, f"{sentence(rng, 80)}\n{line}", "en", f"s{k % 2}") for k in range(300, 340)]
    rows = odd_rows() + clean + [(400, copied, "en", "s0"), (401, copied, "en", "s0"), (402, item, "en", "s1")]
    folder = _saved(spark, scratch, rows, [(1, item), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != "mix":
            assert after.columns == docs.columns
        docs = corpus_pipeline.written(after, "stage")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert {100, 101, 102, 103}.isdisjoint(kept["language"]) and len(kept["shared lines"]) == len(kept["language"])
    assert [k for k in range(300, 340) if line in kept["shared lines"][k].text] == [339]
    assert all(r.n_chars == len(r.text) and r.none == 1 for r in kept["shared lines"].values())
    assert 400 in kept["near duplicates"] and 401 not in kept["near duplicates"]
    assert 402 in kept["near duplicates"] and 402 not in kept["benchmark text"]
    assert {r[0] for r in clean} <= set(kept["benchmark text"])
    assert all(r.copies in (1, 2) for r in kept["mix"].values())


def test_no_documents_give_no_mix(spark, scratch):
    assert corpus_pipeline.run(spark, _saved(spark, scratch, [], [])).collect() == []
