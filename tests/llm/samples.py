"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th ing wh ly ea ou the and".split(),
    "de": "sch ung keit pf ü ß ein ch".split(),
    "es": "ción ñ ado rr ll ue ía os".split(),
}


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate `n_words` synthetic words, split into sentences and lines. Deterministic for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        starts_sentence = not words or "." in words[-1]
        [separator] = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and an ID collision."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "de", None),
        (9004, "12 + 30 = 42", "en", "web"),
        (9005, "\n One\u00a0word\u2003\x1c\x00😀 İSTANBUL\r\nǅ two ", None, None),
        (9006, generate_text(9006, 200_000), "en", "books"),
        (9007, generate_text(9007, 60), "en", "web"),
        (9007, generate_text(9007, 60), "en", "web"),
        (9008, generate_text(9008, 70), "en", "web"),
        (9008, generate_text(9009, 80, "de"), "de", "web"),
        (None, generate_text(9010, 90, "es"), "es", "news"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls.

    Each of `extra_columns` is added with its own name as its value, to test for column name collisions.
    """
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    return spark.createDataFrame(padded, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'{n}' AS `{n}`" for n in extra_columns)
    )
