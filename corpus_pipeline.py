"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds how often the mix repeats each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import contamination, language, lines, mixing, simhash
from keyline.llm.tables import written

# Texts that share less than this with every language's profile aren't prose; a
# single common word already scores several times as much.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that resemble no language of the labelled documents."""
    profiles = language.learn_profiles(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(F.col("text"), profiles).alias("found"))
    return found.where((F.col("found.lang") != language.UNDETERMINED)
                       & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that five or more documents share from all but one; every document stays."""
    kept = lines.drop_shared_lines(docs).select("doc_id", "text", "rest.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table that the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
