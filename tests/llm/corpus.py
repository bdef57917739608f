"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPECIAL_CHARACTERS = (
    "ÉCOLE\u00a0école\u2003😀 \x00 \x1c\x85 ▁ <s> </s> 語 #*$%&|<>  x   y "
)
_SYLLABLES = "an be co de en fa gi ho in ja ke lo mu ne or pa qui re so tu".split()


def create_dataframe(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal "mine" columns that collide with an operator's names, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in [*names, "odd.name"]})


def generate_prose(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = [" ", ", ", ". ", ".\n"]
    weights = [30, 2, 2, 1]
    return "".join(word + rng.choices(separators, weights)[0] for word in words)


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    return " ".join(
        word + "#*$%"[seed % 4] * 3 for word in generate_prose(seed, num_words).split()
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, special characters and duplicates."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r ", None, None),
        (4, "one", "en", None),
        (5, "Two WORDS", "de", "web"),
        (6, "two words", "de", "books"),
        (
            7,
            "a b c a b c a b c d\nsame line\n\n \nsame line\nsame line\r\n",
            "en",
            "books",
        ),
        (8, _SPECIAL_CHARACTERS, "fr", "Éditions"),
        (9, generate_prose(9, 40_000), "en", "books"),
        (10, "x" * 70_000, "en", "web"),
        (11, "la " * 200, "fr", "web"),
        (12, generate_prose(12), "en", "web"),
        (12, generate_prose(12), "en", "web"),
        (12, generate_prose(13), "en", "web"),
        (None, generate_prose(12), "en", "web"),
        (None, generate_prose(14), None, "web"),
        (None, None, None, None),
        (-(2**63), generate_prose(15), "en", "news"),
    ]
