"""Personal data in texts, found by patterns and by labelers that vote.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always counts.  Looser patterns add candidates, such as
phone numbers without a country code.  On each candidate and each strict match
several weak labelers vote: its form, a gazetteer of known prefixes, and the words
before it.  Expectation-maximisation estimates how reliable each labeler is,
from how their votes agree over the whole corpus, and a classifier trained on
the resulting labels decides which candidates count too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63})+")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])")),
)
# Words that announce each kind, and words that announce other numbers.
CUES = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit"),
    "phone": ("phone", "call", "tel", "fax", "mobile", "cell", "contact"),
}
OTHER_CUES = ("isbn", "order", "invoice", "version", "serial", "part", "page", "id", "no")
# Gazetteers: top-level domains of addresses, first digits of cards, country codes of phones.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk us in nl eu ch at be pl se".split())
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
COUNTRY_CODES = ("1", "27", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "61", "81",
                 "86", "91")
NEARBY = 40
LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the local part and on over the domain: linear in the text's length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all strict matches, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x[-9:]) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def loose_spans(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates of the loose patterns that touch no strict match and no earlier candidate."""
    taken, found = sorted((start, end) for _, start, end in strict), []
    for kind, pattern in LOOSE:
        if kind == "email" and "at)" not in text and "at]" not in text:
            continue
        starts = [start for start, _ in taken]
        reach = [0, *accumulate((end for _, end in taken), max)]  # how far the first k spans go
        for start, end in (m.span() for m in pattern.finditer(text)):
            if reach[bisect_left(starts, end)] <= start:
                found.append((kind, start, end))
        taken = sorted({*taken, *((s, e) for _, s, e in found)})
    return found


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a span: 1 personal, 0 not, -1 nothing.

    In order: checksum or length, gazetteer, words before it, characters around it.
    """
    found, digits = text[start:end], _digits(text[start:end])
    if kind == "email":
        form, known = int("@" in found), int(found.rpartition(".")[2].lower() in TOP_DOMAINS)
    elif kind == "ip":
        form, known = int(not digits.startswith("0")), 0 if found.startswith(("0.", "127.", "255.")) else -1
    elif kind == "card":
        form, known = int(luhn(digits)), int(digits.startswith(CARD_STARTS))
    else:
        form = int(len(digits) in range(10, 14))
        known = int(digits.startswith(COUNTRY_CODES)) if found[0] == "+" else -1
    before = re.findall("[a-z]+", text[max(0, start - NEARBY) : start].lower())
    cue = (1 if any(w.startswith(CUES[kind]) for w in before) else 0 if any(w in OTHER_CUES for w in before[-2:])
           else -1)
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return form, known, cue, int(not any(c.isalnum() or c in "-_/=" for c in around))


@dataclass(frozen=True)
class SpanModel:
    """A logistic classifier of spans by kind and votes, and how reliable it found the labelers."""

    weights: np.ndarray
    right: np.ndarray  # labeler x (not personal, personal): how often a vote says so

    @staticmethod
    def features(signatures: list[str]) -> np.ndarray:
        """One column for each kind, and two for each labeler: votes for and against."""
        rows = [s.split(":") for s in signatures]
        return np.array([[*(kind == k for k in KINDS), *(v == w for v in given.split(",") for w in ("1", "0"))]
                         for kind, given in rows], float).reshape(len(rows), len(KINDS) + 2 * LABELERS)

    def accepts(self, signatures: list[str]) -> list[bool]:
        return (self.features(signatures) @ self.weights > 0).tolist()


def fit_spans(signatures: list[str], counts: np.ndarray, turns: int = 50) -> SpanModel:
    """Learn from how often each signature (a kind and its votes) occurs.

    Starts from the majority of votes, then estimates in turn how reliable each
    labeler is on personal and other spans, and how likely each signature is
    personal.  The classifier is fitted to these likelihoods.
    """
    given = np.array([[int(v) for v in s.split(":")[1].split(",")] for s in signatures]).reshape(-1, LABELERS)
    yes, no = given == 1, given == 0
    personal = (yes.sum(axis=1) + 0.5) / (yes.sum(axis=1) + no.sum(axis=1) + 1)
    right = np.full((LABELERS, 2), 0.7)
    for _ in range(turns):
        for c, share in enumerate((1 - personal, personal)):
            for_it, against = (counts * share) @ (yes if c else no), (counts * share) @ (no if c else yes)
            right[:, c] = (for_it + 7) / (for_it + against + 10)  # as if each had been right in 7 of 10 cases
        prior = (counts @ personal + 1) / (counts.sum() + 2)
        odds = (np.log(prior / (1 - prior)) + yes @ np.log(right[:, 1] / (1 - right[:, 0]))
                + no @ np.log((1 - right[:, 1]) / right[:, 0]))
        personal = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    x, weights = SpanModel.features(signatures), np.zeros(len(KINDS) + 2 * LABELERS)
    for _ in range(turns):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (personal - p)) - weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.eye(len(weights)), slope)
    return SpanModel(weights, right)


SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean,signature:string>>"


def _candidates(text: Column) -> Column:
    """All strict and loose spans of each text with their signatures."""

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            text = text or ""
            strict = strict_spans(text)
            every = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
            rows.append([{"kind": s[0], "start": s[1], "end": s[2], "strict": base,
                          "signature": f"{s[0]}:{','.join(map(str, votes(text, *s)))}"} for s, base in every])
        return pd.Series(rows, dtype=object)

    return of(text)


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for each row: kind, start, end (in characters, exclusive) and ``strict``.

    Spans come by kind, then by start.  Null and empty texts have none.  The
    driver gets one count for each signature, of which there are at most
    4 * 3**4.
    """
    marked = written(docs.select(F.col(id_col).alias("doc_id"), _candidates(F.col(text_col)).alias("spans")),
                     "private")
    seen = (marked.select(F.explode("spans").alias("s")).groupBy("s.signature").count().orderBy("signature")
            .toPandas())
    accepted: list[str] = []
    if len(seen):
        signatures = seen["signature"].tolist()
        model = fit_spans(signatures, seen["count"].to_numpy(float))
        accepted = [s for s, yes in zip(signatures, model.accepts(signatures)) if yes]
    kept = F.filter("spans", lambda s: s["strict"] | s["signature"].isin(accepted))
    order = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.transform(kept, lambda s: F.struct(F.array_position(order, s["kind"]).alias("by"), s["start"].alias("at"),
                                                 s.alias("span")))
    return marked.select("doc_id", F.transform(F.array_sort(keyed), lambda s: F.struct(
        *(s["span"][k].alias(k) for k in ("kind", "start", "end", "strict")))).alias("spans"))

