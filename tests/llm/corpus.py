"""Small corpora that are made up for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "it's  they'll\n\nwe'd 'tis o'clock!? 12,345.6 ",
    "no\u00a0break\u2003spaces \u00a0 and\u0085more \u3000\n\u2028x \x1c\x1f y",
    "naïve café, 한국어 텍스트 🙂🙂 e\u0301 \x00 <|endoftext|>",
    "x" * 3000,
    "again " * 400,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "ids digest file row features score label anchor repeats text_hash start length class_id n_words host verdict "
    "key notices list shard sequence_id _salt _metadata"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ra", "ti", "vo", "é", "sch", "th"]
    parts = []
    for position in range(1, num_words + 1):
        word = (
            rng.choice(["the", "of", "and"])
            if position % 4 == 0
            else "".join(rng.choices(syllables, k=3))
        )
        parts.append(
            word + (".\n" if position % 45 == 0 else ". " if position % 9 == 0 else " ")
        )
    return "".join(parts).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in _CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns so that every test also covers column name collisions."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)).coalesce(2)
