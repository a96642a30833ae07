"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter bigrams and trigrams in
rank order.  A text is ranked the same way and given to the language whose
profile is nearest by the out-of-place distance: the sum, over the text's own
most frequent n-grams, of how far each one's rank is from its rank in the
profile, with the profile's length for n-grams that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
MAX_LANGUAGES = 10_000
UNDETERMINED = "und"
BIGRAM = np.uint64(1 << 63)
CHUNK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint64, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the text's words as integers, ascending, and their counts.

    Words are runs of letters, lower-cased and bounded by a blank on each side.
    A trigram holds three code points of 21 bits; a bigram two, and a mark.
    """
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
    inside = codes[1:-1] != 0
    pairs = ((codes[:-2] << np.uint64(21)) | codes[1:-1])[inside]
    grams, counts = np.unique((pairs << np.uint64(21)) | codes[2:][inside], return_counts=True)
    if not len(grams):
        return grams, counts
    firsts = grams >> np.uint64(21)
    starts = np.flatnonzero(np.concatenate([[True], firsts[1:] != firsts[:-1]]))
    return (np.concatenate([grams, firsts[starts] | BIGRAM]),
            np.concatenate([counts, np.add.reduceat(counts, starts)]))


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts by language of the texts of each batch, in chunks of bounded length."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            chunk, length = [], 0
            for text in [*texts, None]:
                if text is not None:
                    chunk.append(text)
                    length += len(text)
                if chunk and (text is None or length >= CHUNK_CHARS):
                    grams, counts = gram_counts("\n".join(chunk))
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": counts})
                    chunk, length = [], 0


@dataclass(frozen=True)
class Profiles:
    """Ranks of each language's n-grams: ``ranks[k, i]`` is that of ``grams[i]`` in ``langs[k]``."""

    langs: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and how near it is: 1 for the same ranking, 0 for nothing in common.

        ``und`` and 0 for a text that is null or has no letter, or if no
        profile was learned.  Ties go to the first language by code point.
        """
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], self.size)
        missed = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top))))
        distance = missed.sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(top)))


def learn_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages named in ``labelled``, counted over all of its texts.

    Rows whose language or text is null are left out.  Only the finished
    profiles reach the driver: ``size`` rows for each language, of which there
    may be ``MAX_LANGUAGES``.
    """
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where("lang is not null and text is not null"))
    counts = (rows.mapInPandas(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= size)
           .select("lang", "gram", "place").limit(size * MAX_LANGUAGES + 1).toPandas())
    if len(top) > size * MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang_col}")
    langs = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(langs), len(grams)), size, np.int32)
    ranks[np.searchsorted(langs, top["lang"]) if langs else [],
          np.searchsorted(grams, top["gram"].to_numpy(np.int64).view(np.uint64))] = top["place"] - 1
    return Profiles(langs, grams, ranks, size)


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` for each text; see ``Profiles.nearest``."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(x) for x in texts], columns=["lang", "score"])

    return nearest(text)
