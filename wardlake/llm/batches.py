"""Utilities for processing Arrow batches with NumPy in size-bounded chunks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 1 << 21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

Batches = Iterable[pa.RecordBatch]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 byte strings, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-list offsets, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns as lists, NumPy or Arrow arrays.

    Sets a small Arrow batch size on the session if none is configured. Spark's default suits
    short rows and makes both the JVM and the Python worker retain buffers of 64 MB or more.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a generator to the rows of each partition, for inherently sequential work."""

    def process_partition(batches: Batches) -> Iterator[Iterable]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= MAX_CHUNK_BYTES:
                yield zip(*buffer, strict=True)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield zip(*buffer, strict=True)

    return map_batches(df, process_partition, schema)


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks whose row `sizes` total at most `limit`; an oversized row gets its own chunk."""
    offsets = counts_to_offsets(sizes.fill_null(0).to_numpy().clip(0))
    start = 0
    while start < len(batch):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield batch.slice(start, end - start)
        start = end


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), MAX_CHUNK_BYTES)


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    size: Column | None = None,
) -> DataFrame:
    """Replace `input_cols` with the columns returned by `func`, one output row per input row.

    Other columns pass through unless `output_ddl` declares a column of the same name. `size` is
    the row size in bytes used for chunking and defaults to the size of the first input column.
    """
    output_schema = StructType.fromDDL(output_ddl)
    replaced_cols = {name.lower() for name in (*input_cols, *output_schema.names)}
    passthrough = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in replaced_cols
    ]
    sized_df = df.select(
        "*", *input_cols, F.octet_length(input_cols[0]) if size is None else size
    )
    aliases = [f"_{index}" for index in range(len(sized_df.columns))]
    required_cols = [aliases[index] for index in passthrough] + aliases[
        len(df.columns) :
    ]
    input_df = sized_df.toDF(*aliases).select(*required_cols)
    n_passthrough = len(passthrough)

    def process_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in split_batch(batch, batch.columns[-1], MAX_CHUNK_BYTES):
                yield [
                    *chunk.columns[:n_passthrough],
                    *func(*chunk.columns[n_passthrough:-1]),
                ]

    mapped_df = map_batches(
        input_df,
        process_partition,
        StructType(input_df.schema.fields[:n_passthrough] + output_schema.fields),
    )
    return mapped_df.toDF(
        *[df.columns[index] for index in passthrough], *output_schema.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by numeric `keys` and pass `func` batches of complete groups with their offsets.

    This avoids the per-group call overhead of `applyInArrow`. The caller must bound group sizes.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            group_starts = changes(*[rows[key].to_numpy() for key in keys])
            pending = [rows.slice(group_starts[-1])]
            if len(group_starts) > 1:
                yield func(rows.slice(0, group_starts[-1]), group_starts)
        for rows in pending:
            yield func(rows, np.array([0, len(rows)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )
