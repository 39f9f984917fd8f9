"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, ranked by `order` descending.

    Spark applies the one-row group limit both before and after the shuffle, so a key with
    millions of versions shuffles only one row per input task.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(column) for column in order])
    ranked_df = df.withColumn("_recency", F.row_number().over(window))
    return ranked_df.filter(F.col("_recency") == 1).drop("_recency")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Rows that share a key must be exact duplicates.

    With string columns this is faster than `dropDuplicates`, which aggregates every column.
    """
    return latest_per_key(df, keys, keys)
