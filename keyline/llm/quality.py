"""Quality rules on documents, backed by the record of the host they come from.

A document fails by its own text (too few words, or too much of it repeated)
or by its host: the share of a host's documents that break a rule is shrunk
towards the share among all hosts, by a beta prior fitted to the hosts, so a
host with two documents is not condemned by one of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import written
from keyline.llm.text import SPACES, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_FAILURES = 0.5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(tokens: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words that the text holds twice or more."""
    if len(tokens) <= window:
        return 0
    ids: dict[bytes, int] = {}
    run = np.fromiter((ids.setdefault(w, len(ids)) for w in tokens), np.int64, len(tokens))
    parts = run
    for k in range(1, window):  # numbers of runs of k + 1 words, from those of k words
        _, parts = np.unique(parts[:-1] * len(ids) + run[k:], return_inverse=True)
    at = np.flatnonzero(np.bincount(parts)[parts] > 1)
    edges = np.bincount(at, minlength=len(run) + 1) - np.bincount(at + window, minlength=len(run) + 1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The measures of one text, as named in ``MEASURES``; all 0 for null."""
    text = text or ""
    tokens = words(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(tokens), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(tokens))


def measures(text: Column) -> Column:
    """A struct of the measures of each text."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(x) for x in texts], columns=names)

    return of(text)


def text_failed() -> Column:
    """Whether a measured text fails by itself."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def rule_broken() -> Column:
    """Whether a document counts against its host: it fails, or is mostly symbols or repeated lines."""
    return (F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars"))
            | (5 * F.col("n_dup_lines") > F.col("n_words")))


def host_records(measured: DataFrame) -> DataFrame:
    """For each host (null is one too): documents, failures and the shrunk failure rate.

    The prior's mean is the hosts' mean rate and its strength follows from how
    far their rates differ beyond chance (method of moments); with one host,
    or hosts that all agree, the prior weighs as much as a thousand documents.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"),
                                         F.sum(rule_broken().cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                     F.avg(1 / F.col("n")).alias("chance")).first()
    mean = seen["mean"] or 0.0
    within = mean * (1 - mean)
    beyond = (seen["spread"] or 0.0) - within * (seen["chance"] or 0.0)
    strength = min(max(within / beyond - 1, 1.0), 1000.0) if beyond > 0 else 1000.0
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("n") + strength))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per input row: id, measures, ``base_failed``, the host's ``host_rate`` and ``kept``.

    A document is kept if its text passes and its host's shrunk failure rate is
    at most ``max_host_failures``.  Null and empty texts fail.  Only hosts over
    the limit are joined back, and the rows hold no texts by then.
    """
    measured = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                    measures(F.col(text_col)).alias("m"))
        .select("doc_id", "host", "m.*").withColumn("base_failed", text_failed()), "quality")
    bad = (host_records(measured).where(F.col("rate") > max_host_failures)
           .select(F.col("host").alias("bad_host"), F.col("rate").alias("host_rate")))
    return (measured.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_rate").isNull())
            .drop("bad_host"))
