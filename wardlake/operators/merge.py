"""Row-level merge operations that write only the changed rows.

All operations are idempotent: reapplying a batch produces the same rows. Changes are stored
alongside the table and committed atomically; `Table.compact` merges them in later.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.operators.dedup import deduplicate_by_key
from wardlake.operators.joins import lookup, union_by_name
from wardlake.scratch import Snapshot, snapshot
from wardlake.sources.changes import CHANGE_TYPE, OLD_PARTITION
from wardlake.sources.warehouse import Table

# Struct of selected columns from the row being replaced (its pre-image); null for inserts.
REPLACED_COLUMN = "_replaced"


@dataclass(frozen=True)
class MergePlan:
    """Changes to a table that have been computed but not yet committed.

    A job that fails before `commit()` computes the same changes on retry.
    """

    table: Table
    key: str
    changes: Snapshot

    def commit(self) -> None:
        """Commit the changes atomically."""
        self.table.amend(self.changes.rows.drop(REPLACED_COLUMN), [self.key])


def _find_upsert_changes(
    table: Table,
    updates: DataFrame,
    key: str,
    version_cols: Sequence[str],
    recall: Sequence[str] = (),
) -> DataFrame:
    target_df = table.read() if table.exists() else updates.limit(0)
    # For a small batch, the semi join scans the target keys without shuffling them.
    matched_df = target_df.join(updates.select(key), key, "left_semi").select(
        key,
        F.struct(*version_cols, *recall).alias(REPLACED_COLUMN),
        F.col(table.partition).alias(OLD_PARTITION),
    )
    is_insert = F.isnull(REPLACED_COLUMN)
    is_newer = F.struct(*version_cols) > F.struct(
        *[F.col(REPLACED_COLUMN)[n].alias(n) for n in version_cols]
    )
    changes = updates.join(matched_df, key, "left").filter(is_insert | is_newer)
    return changes.withColumn(
        CHANGE_TYPE, F.when(is_insert, "inserted").otherwise("updated")
    )


def upsert(
    table: Table, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> None:
    """Insert new keys and replace existing rows with strictly newer versions.

    `updates` must have one row per key. A row may move to another partition. New columns are added
    to the table schema, and columns missing from `updates` are null in the upserted rows.
    """
    table.amend(
        _find_upsert_changes(table, updates, key, version_cols).drop(REPLACED_COLUMN),
        [key],
    )


def plan_upsert(
    table: Table,
    updates: DataFrame,
    key: str,
    version_cols: Sequence[str],
    recall: Sequence[str] = (),
) -> MergePlan:
    """Plan an `upsert` without applying it, capturing the `recall` columns of each replaced row."""
    return MergePlan(
        table,
        key,
        snapshot(_find_upsert_changes(table, updates, key, version_cols, recall)),
    )


def replace_keys(
    table: Table, df: DataFrame, keys: Sequence[str], obsolete: DataFrame | None = None
) -> None:
    """Insert or replace the rows of `df` (one per key) and delete `obsolete` keys not in `df`."""
    changes = [df.withColumn(CHANGE_TYPE, F.lit("replaced"))]
    if obsolete is not None:
        deletes = lookup(
            obsolete.select(*keys).distinct(), df.select(*keys), keys, "left_anti"
        )
        changes.append(deletes.withColumn(CHANGE_TYPE, F.lit("deleted")))
    table.amend(union_by_name(changes), keys)


def append_new_keys(table: Table, df: DataFrame, key: str) -> int:
    """Append one row for each key not already in the table and return the number appended.

    Rows that share a key are duplicates, so only the partitions and key range of `df` are scanned.
    """
    new_df = deduplicate_by_key(df, [key])
    if table.exists():
        batch_stats = df.agg(F.collect_set(table.partition), F.min(key), F.max(key))
        partitions, min_key, max_key = batch_stats.first()
        existing_df = table.read_partitions(partitions).filter(
            F.col(key).between(min_key, max_key)
        )
        new_df = new_df.join(existing_df.select(key), key, "left_anti")
    return table.append(new_df)


def get_partition_months(batch: DataFrame, *time_cols: Column | str) -> list[int]:
    """Return the distinct months in a batch's `time_cols`, which are the partitions to read."""
    timestamps = batch.select(F.explode(F.array(*time_cols)).alias("at")).dropna()
    return timestamps.agg(F.collect_set(year_month("at"))).first()[0]
