"""The operators applied to whole tables: one function ``(spark, data_dir)`` for each.

Texts in the results are given by their SHA-256, so that results stay small and
can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import (contamination, language, language_model, lines, mixing, packing, passages, phrases,
                         private_data, quality, simhash, warc)
from keyline.llm.text import in_bucket
from keyline.session import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = in_bucket(F.col("doc_id"), 4, 2)
    profiles = language.learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document are shared by others and dropped, and what is left."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.copies(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the personal data that strict patterns find in each document, and all spans found."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [number(strict, kind) for kind in private_data.KINDS]
    return private_data.find_private(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a word model learned from nine tenths of them."""
    held_out = in_bucket(F.col("doc_id"), 10, 0)
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    pages = _table(spark, data_dir, "pages")
    path = new_output_dir(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path).where("gap is null")
    id_type = pages.schema["page_id"].dataType
    return records.select(warc.page_of(F.col("record_id")).cast(id_type).alias("page_id"), "payload_bytes",
                          F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                          warc.page_of(F.col("refers_to")).cast(id_type).alias("refers_to"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages and are removed, and what is left."""
    kept = passages.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it and its host pass the rules."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1, by_word=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return phrases.strongest_phrases(_table(spark, data_dir, "documents"))
