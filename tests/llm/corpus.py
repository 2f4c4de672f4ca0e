"""Small made-up corpora with odd rows, and word rules for plain re-computation."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, score string, k1 int, n_words string"


def frame(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], SCHEMA)


def passages(seed: int, docs: int = 60) -> list[tuple[int, str | None]]:
    """Random word salad in which some documents share passages, lines or everything."""
    pick = random.Random(seed)
    words = [a + b for a in ("ka", "Lo", "mi", "né", "ru") for b in ("ta", "ss", "vi", "do", "ü", "p")]
    salad = lambda n: pick.choices(words, k=n)
    shared = [salad(n) for n in (12, 36, 50, 90)]
    made = []
    for i in range(docs):
        text = salad(pick.randint(0, 120))
        for _ in range(pick.randint(0, 2)):
            at = pick.randint(0, len(text))
            text[at:at] = pick.choice(shared)
        made.append((i, pick.choice([" ", "\n", "  "]).join(text)))
    for i in range(docs, docs + 12):
        text = made[pick.randint(0, 8)][1].split(" ")
        if i % 2 and text:
            text[pick.randrange(len(text))] = "changed"
        made.append((i, " ".join(text)))
    return [*made, (900, None), (901, ""), (902, " \n "), (903, "one"), (904, "one"), (905, "ONE"), (906, "so " * 3000)]


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
