"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row rank size group offset count digest node score kept shard slot held_out spans lot "
    "label cell item start end removed taken rule verdict a.b"
).split()
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return split((text or "").translate(ASCII_LOWERCASE_TABLE))


def random_text(seed: int, n_words: int) -> str:
    """Generate random five-letter words, so texts with different seeds rarely share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a cached DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(2).cache()


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


LONG_TEXT = random_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, random_text(1, 80), "en", "web"),
    (1, random_text(1, 80), "en", "web"),
    (1, random_text(2, 70), "en", "web"),
    (2, random_text(1, 80), None, None),
    (None, random_text(3, 60), "en", None),
    (None, None, None, None),
    (4, "", "en", "web"),
    (5, " \t\r\n\x0b\x0c", "de", "books"),
    (6, "ÉCOLE École a\u00a0b 🙂 漢字\nOne", "fr", "Books"),
    (7, LONG_TEXT, "en", "books"),
    (8, "x" * 30_000, "en", "é"),
]
