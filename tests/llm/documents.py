"""Small made-up documents, odd ones included: nulls, empty and long texts, repeated rows, clashing names."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_words string, copies int, rest string"
SYLLABLES = {"en": "the and ing tion er on at en is or".split(), "de": "der ung sch ein heit und keit zu ver ich".split()}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def frame(spark, rows):
    """Rows of id, text and, where given, language and source, with columns that other code also uses."""
    full = [(*row, *[None] * (4 - len(row)), "x", 7, "y") for row in rows]
    return spark.createDataFrame(full, COLUMNS)


def odd_rows(seed: int = 1) -> list[tuple]:
    """Documents that share lines and passages, next to odd ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, 30) for _ in range(3)]
    rows = []
    for k in range(40):
        lang = "de" if k % 3 == 0 else "en"
        lines = [sentence(rng, rng.randint(1, 40), lang) for _ in range(rng.randint(1, 6))]
        if k % 2:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["  ", "", "\t"]) + rng.choice(shared).upper())
        if k % 5 == 0:
            lines.append(rng.choice(shared))
        rows.append((k, "\n".join(lines), lang, f"s{k % 4}"))
    again = sentence(rng, 25)
    return [*rows, (100, None, "en", "s0"), (101, "", None, None), (102, " \n\t ", "en", None),
            (103, "12 34 !?", "de", "s1"), (104, f"{again} {again} {again}", "en", "s1"),
            (105, sentence(rng, 5000), "en", "s2"), rows[3], rows[3], (None, rows[5][1], "en", "s0"),
            (106, "ÉTÉ   naïve word \U0001f600", "en", "s0")]
