"""Synthetic test documents. The vocabulary, low-quality text and insults are all invented."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ße ée".split()
INSULT_STEMS = ("grox", "zarg", "blech")

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row key size copies target fingerprint component score label draw length piece position number place salt"
    " digest payload rank before _salt _id"
).split() + ["a.b", "with space"]


def random_words(dice: random.Random, count: int) -> list[str]:
    return [
        "".join(dice.choices(_SYLLABLES, k=dice.randint(1, 3))) for _ in range(count)
    ]


def prose(dice: random.Random, count: int) -> str:
    return " ".join(
        word + dice.choice([""] * 9 + [".", ",", ".\n"])
        for word in random_words(dice, count)
    )


def junk(dice: random.Random, count: int) -> str:
    words = random_words(dice, count)
    return dice.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            " ".join(f"{word} " * 6 for word in words[::6]),
        ]
    )


def insulting(dice: random.Random, count: int) -> str:
    words = prose(dice, count).split(" ")
    for _ in range(2 + count // 80):
        words.insert(
            dice.randrange(len(words)),
            dice.choice(INSULT_STEMS) + dice.choice(_SYLLABLES),
        )
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, unusual characters, and duplicate texts and rows."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 300)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "É ß İ 😀\u00a0nbsp\u2003em\x1cfs \x00 e\u0301 \u0301",
    ]
    texts += [
        prose(rng, 500_000),
        "x" * 70_000,
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        *(prose(rng, 40) for _ in range(20)),
    ]
    rows = [
        (3 * i - 7, text, [None, "", "web", "Web"][i % 4])
        for i, text in enumerate(texts)
    ]
    return [*rows, rows[-1], (None, prose(rng, 30), "web"), (2**62, "last", "web")]


def frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, schema, rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))
