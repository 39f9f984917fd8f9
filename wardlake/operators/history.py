"""Build SCD Type 2 history from a log of full record versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.ordered import (
    LastBefore,
    NextValue,
    Rank,
    scan_groups,
    scan_small_groups,
    split_large_groups,
)


def build_state_history(
    versions: DataFrame, key: str, order: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive versions with identical `tracked_cols` into one row.

    The first `order` column is the version timestamp; rows that tie on `order` must be duplicates.

    Output columns: the key, version_no, the tracked columns, valid_from, valid_to, is_current.
    """
    state = F.struct(*tracked_cols)
    valid_from = F.col(order[0])

    def build_intervals(df: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
        lagged_df = scan(df, [key], order, previous=LastBefore(state))
        changes = lagged_df.filter(~state.eqNullSafe(F.col("previous"))).drop(
            "previous"
        )
        return scan(
            changes, [key], order, version_no=Rank(), valid_to=NextValue(valid_from)
        ).select(
            key,
            "version_no",
            *tracked_cols,
            valid_from.alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )

    # For regular keys both scans share one shuffle. Only skewed keys are materialized and sliced.
    regular_df, skewed_df = split_large_groups(
        versions.select(key, *order, *tracked_cols), key
    )
    history = build_intervals(regular_df, scan_small_groups)
    return (
        history
        if skewed_df is None
        else history.union(build_intervals(skewed_df.distinct(), scan_groups))
    )
