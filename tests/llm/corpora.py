"""Small corpora with the cases that break operators. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id BIGINT, text STRING, source STRING"

_SYLLABLES = "ka lo mi nu pe ra si to vu za é ß 日".split()
_STOPWORDS = "the of and to in a".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "variant digest size kept count rank row item start length offset shard bucket component low high "
    "signature tags host path rule verdict key tie position block at _salt _lane _weight was_null others"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "É é \u00a0 \u2003 😀",
    "a\x00b c",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        return (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [". ", ".\n"]) for _ in range(n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_corpus(seed: int = 0) -> list[tuple]:
    """Generate a corpus of edge cases.

    Covers exact and near duplicates, shared lines and passages, a skewed source, a very long text,
    and null or blank values.
    """
    rng = random.Random(seed)
    base = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    line = "All rights reserved"
    texts = [generate_prose(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [texts[3]] * 70 + [texts[4].replace(" ", " \t ")] + [texts[5].upper()]
    texts += [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(40)]
    texts += [
        f"{generate_prose(rng, rng.randint(1, 30))} {passage} {generate_prose(rng, rng.randint(1, 30))}"
        for _ in range(25)
    ]
    texts += [
        f"{generate_prose(rng, 9)}\n{rng.choice([line, line.upper(), f' {line}\r'])}\n"
        for _ in range(12)
    ]
    texts += [
        generate_prose(rng, 30_000),
        "ab " * 400,
        "x" * 70 + "ab " * 90,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    sources = ["hot"] * 6 + ["a", "b", "Z", "é", "", None]
    rows = [(7 * i - 300, text, rng.choice(sources)) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[1], (None, base, "hot"), (2**62, base, "a")]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*COLLIDING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def table(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    return with_colliding_columns(spark.createDataFrame(rows, schema))


def to_id_text_pairs(rows: list[tuple]) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs, dropping null IDs and treating null text as empty, as the operators do."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]
