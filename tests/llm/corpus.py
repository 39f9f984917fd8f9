"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "fingerprint",
        "component_id",
        "node",
        "count",
        "words",
        "start",
        "end",
    ),
    *(
        "spans",
        "lines",
        "deleted",
        "part",
        "score",
        "kept",
        "rank",
        "_0",
        "a.b",
        "two words",
    ),
)


def generate_text(rng: random.Random, word_count: int, vocab_size: int = 5000) -> str:
    """Generate text from uniformly sampled words, so that texts have minimal overlap."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with multiple partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions with an operator's internal columns."""
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])
