"""Packed sequences against the documents' own tokens."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyline.llm import packing, queries
from tests.llm.documents import frame, odd_rows, sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(rows, tokens: dict, size: int, max_padding: float) -> None:
    """Pieces cover their documents, sequences have no gaps, and little is padded."""
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r.length > 0
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(documents) == set(tokens)
    for doc_id, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert b"".join(bytes(r.ids) for r in pieces) == np.array(tokens[doc_id], "<u4").tobytes()
        assert {r.doc_tokens for r in pieces} == {len(tokens[doc_id])}
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        filled = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]] and filled <= size
        padding += size - filled if filled & (filled - 1) else 0
    assert padding <= max_padding * sum(map(len, tokens.values()))


@pytest.mark.parametrize("size, max_padding, by_word", [(64, 0.001, True), (64, 0.05, False), (2048, 0.001, True)])
def test_every_token_lies_in_one_place(spark, size, max_padding, by_word):
    rng = random.Random(8)
    texts = {k: sentence(rng, rng.randint(0, 90)) for k in range(200, 400)}
    texts |= {doc_id: text for doc_id, text, *_ in odd_rows() if doc_id is not None}
    texts |= {500: " a b\x1cc  don't <|endoftext|> é ́e", 501: "same text", 502: "same text"}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokens = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for k, text in texts.items()}
    docs = frame(spark, list(texts.items())).repartition(5)
    got = packing.pack_documents(docs, TOKENIZER, 1, size=size, max_padding=max_padding, by_word=by_word).collect()
    check_sequences(got, tokens, size, max_padding)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    got = packing.pack_documents(frame(spark, rows), TOKENIZER, 1, size=8).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in got) == [(0, 1), (0, 2), (1, 3), (1, 3)]
    assert packing.pack_documents(frame(spark, []), TOKENIZER, 1).collect() == []


def test_lengths_that_fit_badly_are_cut_and_not_padded():
    size, counts = 100, np.zeros(100, np.int64)
    counts[51] = 1000
    plan = packing.Plan(counts, size, 0.001)
    filled = collections.Counter()
    for rank in range(1000):
        for _, length, sequence, _ in plan.place(51, rank):
            filled[sequence] += length
    assert sum(filled.values()) == 51_000 and all(n == 100 or n & (n - 1) == 0 for n in filled.values())


def test_counts_of_any_size_are_planned_alike():
    small = np.random.default_rng(3).integers(0, 50, 2048)
    assert len(packing.patterns(small * 10**9, 2048)) < 3 * 2048


def test_the_query_gives_checksums_of_the_ids(spark, scratch):
    text = "one two three"  # with the end four ids, which fill a sequence of their own
    frame(spark, [(1, text)]).write.parquet(f"{scratch}/documents.parquet")
    ids = [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 1]
    got = queries.pack_documents(spark, scratch).collect()
    assert [tuple(r)[:5] for r in got] == [(1, 0, 4, zlib.crc32(np.array(ids, "<u4").tobytes()), 4)] and got[0].offset == 0
