"""Sessionize activity per key based on an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_session_numbers(
    df: DataFrame, key_col: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add a 1-based `session_no` per key; inactivity longer than `gap` starts a new session.

    Each row holds the activity in one time bucket, such as an hour or a day, with its first and
    last timestamps in `start_col` and `end_col`. Buckets must not be longer than `gap`. All rows
    for a key are processed by a single task, so pre-aggregate hot keys per bucket; the number of
    buckets then bounds the rows per key.
    """
    window = Window.partitionBy(key_col).orderBy(start_col)
    prev_end = F.lag(end_col).over(window).cast("timestamp_ntz")
    is_new_session = prev_end.isNull() | (
        F.col(start_col).cast("timestamp_ntz") > prev_end + gap
    )
    flagged_df = df.withColumn("session_no", is_new_session.cast("int"))
    return flagged_df.withColumn(
        "session_no", F.sum("session_no").over(window).cast("int")
    )
