"""Lineage columns that record the source and load time of bronze rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import timestamp_ntz_literal

LINEAGE_COLUMNS = ("_loaded_at", "_source", "_layer", "_batch_id")
# Timestamp format used in batch IDs and run IDs.
BATCH_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_lineage(df: DataFrame, source: str, batch_id: str | None = None) -> DataFrame:
    """Add bronze-layer lineage columns. `batch_id` defaults to the formatted load time.

    The load time is a literal, so a retried task writes the same values.
    """
    loaded_at = utc_now()
    batch_id = batch_id or loaded_at.strftime(BATCH_TIMESTAMP_FORMAT)
    values = (
        timestamp_ntz_literal(loaded_at),
        F.lit(source),
        F.lit("bronze"),
        F.lit(batch_id),
    )
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values, strict=True)))
