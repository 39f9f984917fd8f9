"""Key-based and temporal joins that scale linearly under key skew."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import epoch_micros
from wardlake.operators.ordered import LastBefore, SumBefore, scan_groups


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which Spark normally skips after an aggregation on the same keys. The null-safe
    comparison uses different join keys and so preserves that shuffle. Spark broadcasts `other`
    if its measured size is small enough.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_non_null_keys(
    df: DataFrame, other: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup` in which null keys never match.

    Rows with a null key are salted with a hash of the `spread_by` columns to avoid partition skew.
    """
    salt = F.when(F.isnull(key), F.xxhash64(*spread_by)).otherwise(0)
    non_null_df = other.dropna(subset=key).withColumn(
        "_lot", F.isnull(key).cast("bigint")
    )
    return lookup(df.withColumn("_lot", salt), non_null_df, [key, "_lot"]).drop("_lot")


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_to_period(micros: Column, bin_size: int) -> Column:
    return micros - F.pmod(micros, F.lit(bin_size))


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each row to the most recent event for its key, or to the next event if `forward`.

    `events` must have at most one row per key and timestamp. Equal timestamps match unless
    `strict`. Rows with a null key, a null timestamp or no matching event get nulls. To avoid a
    pairwise join, both sides are unioned into one timeline and events are forward-filled along it.
    """
    event_cols = [name for name in events.columns if name != key]
    direction = -1 if forward else 1
    event_rows = events.dropna(subset=[key, event_time_col]).select(
        key,
        (epoch_micros(F.col(event_time_col)) * direction).alias("_at"),
        F.lit(0).alias("_turn"),
        F.struct(*event_cols).alias("_event"),
    )
    probe_rows = df.withColumns(
        {
            "_at": epoch_micros(F.col(time_col)) * direction,
            "_turn": F.lit(-1 if strict else 1),
        }
    )
    timeline = scan_groups(
        union_by_name([probe_rows, event_rows]),
        [key],
        ["_at", "_turn"],
        nearest=LastBefore(F.col("_event")),
    )
    return timeline.filter(F.col("_turn") != 0).select(*df.columns, "nearest.*")


def count_preceding_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Count the events for each row's key within its `lookback` window, both bounds inclusive.

    Adds `event_count` and `last_event`, a struct of the latest event's columns; timestamp ties
    are broken by the greatest struct. The rows of `df` must be distinct. The count is the
    difference between running counts at the two bounds, so matching events are never enumerated.
    """
    event_cols = [name for name in events.columns if name != key]
    event_counts = (
        events.dropna(subset=[key, event_time_col])
        .groupBy(key, F.col(event_time_col).alias("_at"))
        .agg(
            F.count("*").alias("_events"), F.max(F.struct(*event_cols)).alias("_event")
        )
        .withColumn("_turn", F.lit(0))
    )
    bounds = F.array(
        F.struct((F.col(time_col) - lookback).alias("_at"), F.lit(-1).alias("_turn")),
        F.struct(F.col(time_col).alias("_at"), F.lit(1).alias("_turn")),
    )
    timeline = scan_groups(
        union_by_name([df.select("*", F.inline(bounds)), event_counts]),
        [key],
        ["_at", "_turn"],
        seen=SumBefore(F.col("_events")),
        latest=LastBefore(F.col("_event")),
    )
    count = F.sum(F.col("seen") * F.col("_turn"))
    return (
        timeline.filter(F.col("_turn") != 0)
        .groupBy(*df.columns)
        .agg(
            count.alias("event_count"),
            F.when(count > 0, F.max_by("latest", "_turn")).alias("last_event"),
        )
    )


def count_neighbours(
    df: DataFrame, key: str, time_col: str, distance: timedelta
) -> DataFrame:
    """Add `neighbours`, the number of other rows with the same key less than `distance` apart.

    Rows are pre-aggregated by key and timestamp. Each window partition then covers one key and a
    short time bin, plus replicated counts from just outside the bin's boundaries.
    """
    radius = _to_micros(distance) - 1
    bin_size = 32 * _to_micros(distance)
    micros = F.col("_micros")
    bins = F.array(
        _floor_to_period(micros - radius, bin_size),
        _floor_to_period(micros + radius, bin_size),
    )
    window = (
        Window.partitionBy(key, "_period").orderBy(micros).rangeBetween(-radius, radius)
    )
    counts = (
        df.groupBy(key, time_col)
        .count()
        .withColumn("_micros", epoch_micros(F.col(time_col)))
        .withColumn("_period", F.explode(F.array_distinct(bins)))
        .withColumn("neighbours", F.sum("count").over(window) - 1)
        .filter(F.col("_period") == _floor_to_period(micros, bin_size))
    )
    return lookup(
        df, counts.select(key, time_col, "neighbours"), [key, time_col], "inner"
    )


def forward_range_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    lookahead: timedelta,
) -> DataFrame:
    """Join each row to the events for its key within its `lookahead` window, both bounds inclusive.

    Time bins of that length are added to the join key, so a row is only compared with events in
    its own bin and the next. Unmatched rows are dropped, because in an outer join Spark could
    neither broadcast a small `df` nor split the events of a skewed key.
    """
    bin_size = _to_micros(lookahead)
    bin_start = _floor_to_period(epoch_micros(F.col(time_col)), bin_size)
    binned_df = df.withColumn(
        "_period", F.explode(F.array(bin_start, bin_start + bin_size))
    )
    binned_events = events.withColumn(
        "_period", _floor_to_period(epoch_micros(F.col(event_time_col)), bin_size)
    )
    return (
        binned_df.join(binned_events, [key, "_period"])
        .filter(
            F.col(event_time_col).between(F.col(time_col), F.col(time_col) + lookahead)
        )
        .drop("_period")
    )
