"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
into consecutive slices, the window runs within each slice, and a small table of carry values adds
the contribution of the other slices. Smaller groups are not split and cost one shuffle, as usual.

Slice boundaries are chosen by sampling, which affects task balance but never the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.money import apply_as_decimal
from wardlake.functions.planning import prevent_inlining
from wardlake.scratch import Snapshot, snapshot
from wardlake.session import shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.wardlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
# Limits the number of slice boundaries and the size of the broadcast carry and key tables.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32


class Scan(ABC):
    """A window function that can be computed per slice and then combined."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return a slice's partial aggregate, used to compute the other slices' carry values."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the slice summaries of its group."""

    @abstractmethod
    def result(self, carry: Column, window: WindowSpec) -> Column:
        """Return the final value for a row. `carry` is null if the group was not split."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SumBefore(Scan):
    """The sum of `value` over the group's preceding rows, or 0 for the first row."""

    value: Column

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_frame(slice_window))

    def result(self, carry, window):
        local_sum = F.sum(self.value).over(_preceding_frame(window))
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local_sum, F.lit(0))


@dataclass(frozen=True)
class GroupTotal(Scan):
    """The sum of `value` over the whole group."""

    value: Column

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_unbounded_frame(slice_window))

    def result(self, carry, window):
        return F.coalesce(carry, F.sum(self.value).over(_unbounded_frame(window)))


@dataclass(frozen=True)
class LastBefore(Scan):
    """The last non-null `value` among the group's preceding rows."""

    value: Column

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_window):
        return F.last(summary, ignorenulls=True).over(_preceding_frame(slice_window))

    def result(self, carry, window):
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(_preceding_frame(window)), carry
        )


@dataclass(frozen=True)
class NextValue(Scan):
    """The `value` of the group's next row, or null for the last row. `value` must be non-null."""

    value: Column

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def carry(self, summary, slice_window):
        return F.lead(summary).over(slice_window)

    def result(self, carry, window):
        return F.coalesce(F.lead(self.value).over(window), carry)


class Rank(Scan):
    """The row's rank in its group: one plus the number of strictly preceding rows."""

    def summary(self, sort_key):
        return F.count("*")

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_frame(slice_window))

    def result(self, carry, window):
        return (F.coalesce(carry, F.lit(0)) + F.rank().over(window)).cast("int")


def scan_small_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Compute `scan_groups` with one standard window, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: scan.result(F.lit(None), window) for name, scan in scans.items()}
    )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by `keys` and sorted by `order` ascending.

    Rows that tie on `order` may be processed in different tasks, so they must not depend on each
    other: either the scan is a `Rank`, or their values are null.
    """
    source = snapshot(df)
    boundaries = _find_slice_boundaries(source, keys, order)
    if boundaries is None:
        return scan_small_groups(source.rows, keys, order, **scans)
    sliced_df = _with_slices(source.rows, keys, order, boundaries)
    joined_df = sliced_df.join(
        F.broadcast(_compute_slice_carries(sliced_df, order, scans)),
        ["_group", "_slice"],
        "left",
    )
    window = Window.partitionBy(*keys, "_slice", "_tie_share").orderBy(*order)
    results = [
        scan.result(F.col(f"_{name}"), window).alias(name)
        for name, scan in scans.items()
    ]
    return joined_df.select(*df.columns, *results)


def split_large_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none).

    This lets a job use its more expensive path only for the few skewed keys. `df` is read more
    than once, and `key` must not be null.
    """
    min_rows = _min_slice_rows(df.sparkSession)
    min_samples = min(SAMPLES_PER_SLICE, min_rows)
    sample_counts = (
        df.select(key).sample(min_samples / min_rows, seed=0).groupBy(key).count()
    )
    skewed_keys = snapshot(
        sample_counts.filter(F.col("count") >= min_samples).select(key)
    )
    if not skewed_keys.count:
        return df, None
    keys_df = (
        F.broadcast(skewed_keys.rows)
        if skewed_keys.count <= MAX_SLICES
        else skewed_keys.rows
    )
    return df.join(keys_df, key, "left_anti"), df.join(keys_df, key, "left_semi")


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _find_slice_boundaries(
    source: Snapshot, keys: Sequence[str], order: Sequence[str]
) -> Snapshot | None:
    """Sample up to about `MAX_SLICES` boundaries for large groups; return None if there are none."""
    spark = source.rows.sparkSession
    num_slices = min(2 * shuffle_partitions(spark), MAX_SLICES)
    rows_per_slice = max(_min_slice_rows(spark), source.count // num_slices + 1)
    if source.count <= rows_per_slice:
        return None

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = snapshot(
        source.rows.select(*keys, *order)
        .sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_nth") % stride == 0)
        .drop("_nth")
    )
    return boundaries if boundaries.count else None


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: Snapshot
) -> DataFrame:
    """Assign slice numbers in sort order. Rows exactly on a boundary form their own slice."""
    sort_key = F.struct(*keys, *order)
    index = F.col("_passed")
    boundary_array = boundaries.rows.agg(F.sort_array(F.collect_set(sort_key))).scalar()

    # Binary search for the number of boundaries at or before each row.
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(boundaries.count.bit_length())):
        candidate = index + (1 << bit)
        should_advance = F.get(boundary_array, candidate - 1) <= sort_key
        df = df.withColumn(
            "_passed", F.when(should_advance, candidate).otherwise(index)
        )
    df = df.withColumn("_passed", prevent_inlining(index))

    def is_same_group(boundary: Column) -> Column:
        group_key = F.struct(*[boundary[key].alias(key) for key in keys])
        return boundary.isNotNull() & (group_key == F.struct(*keys))

    lower_bound = F.get(boundary_array, index - 1)
    upper_bound = F.get(boundary_array, index)
    on_boundary = sort_key.eqNullSafe(lower_bound)
    is_split = is_same_group(lower_bound) | is_same_group(upper_bound)
    return df.withColumns(
        {
            "_group": F.when(is_split, F.struct(*keys)),
            "_slice": F.when(is_split, 2 * index - on_boundary.cast("int")),
            # A heavily skewed sort key is always a boundary; salt its rows by input partition.
            "_tie_share": F.when(on_boundary, F.spark_partition_id()),
        }
    )


def _compute_slice_carries(
    df: DataFrame, order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Return one row of carry values per slice of the split groups, at most three per boundary."""
    sort_key = F.struct(*order)
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    return (
        df.filter(F.isnotnull("_slice"))
        .groupBy("_group", "_slice")
        .agg(
            *[scan.summary(sort_key).alias(f"_{name}") for name, scan in scans.items()]
        )
        .withColumns(
            {
                f"_{name}": scan.carry(F.col(f"_{name}"), slice_window)
                for name, scan in scans.items()
            }
        )
    )


def with_rank(
    df: DataFrame, value_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a rank by `value_col` descending; ties share a rank and leave a gap."""
    negated_df = df.withColumn("_negated", -F.col(value_col))
    return scan_groups(negated_df, within, ["_negated"], **{rank_col: Rank()}).drop(
        "_negated"
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Compute one linearly interpolated percentile per fraction for each group.

    Uses a histogram of distinct values, so no task holds all values of a group. Each result is
    the double nearest to the exact percentile. The `values` column holds the non-null count.
    """
    value, count = F.col(value_col), F.col("count")
    histogram = df.filter(value.isNotNull()).groupBy(*keys, value_col).count()
    cumulative_df = scan_groups(
        histogram, keys, [value_col], below=SumBefore(count), values=GroupTotal(count)
    )

    def compute_percentile(fraction: float) -> Column:
        rank = (F.col("values") - 1) * F.lit(Decimal(str(fraction)))
        lower = F.max(F.when(F.col("below") <= F.floor(rank), value))
        upper = F.max(F.when(F.col("below") <= F.ceil(rank), value))
        interpolated = apply_as_decimal(
            lambda low, high: low + (high - low) * (rank % 1), lower, upper
        )
        return interpolated.cast("double")

    return cumulative_df.groupBy(*keys, "values").agg(
        *[
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )
