"""Merge-on-read: combine a base table with changes that have not been compacted yet."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from wardlake.functions.columns import quoted

# Change metadata columns, which are not part of the table schema: the merge sequence number, the
# change type, and the partition of the replaced row.
MERGE_NO, CHANGE_TYPE, OLD_PARTITION = BOOKKEEPING = (
    "_merge_no",
    "_change",
    "_old_partition",
)


def build_current_rows_query(
    base_table: str,
    base_schema: StructType,
    changes_relation: str,
    changes_schema: StructType,
    keys: Sequence[str],
) -> str:
    """Build SQL for the unchanged base rows plus each key's latest change, unless it is a delete.

    Filters on the result are pushed down to the base scan. Base rows are shuffled only when the
    changed keys exceed the broadcast threshold.
    """
    base_names = {name.lower() for name in base_schema.names}
    data_columns = [
        column for column in changes_schema if column.name not in BOOKKEEPING
    ]
    quoted_names = [quoted(column.name) for column in data_columns]
    base_projection = [
        name if column.name.lower() in base_names else f"NULL AS {name}"
        for name, column in zip(quoted_names, data_columns, strict=True)
    ]
    join_condition = " AND ".join(
        f"base.{key} <=> changed.{key}" for key in map(quoted, keys)
    )
    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {MERGE_NO} DESC"
    )
    return f"""
        SELECT {", ".join(base_projection)} FROM {base_table} AS base
        LEFT ANTI JOIN {changes_relation} AS changed ON {join_condition}
        UNION ALL
        SELECT {", ".join(quoted_names)}
        FROM (SELECT *, row_number() OVER ({window_spec}) AS _recency FROM {changes_relation})
        WHERE _recency = 1 AND {CHANGE_TYPE} <> 'deleted'"""
