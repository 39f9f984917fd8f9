"""Readers for CSV exports with inconsistent headers.

Spark's CSV source maps columns by position and cannot reject individual files. These readers parse
each line using its own file's header instead. Lines must end in LF or CRLF; multiline fields are
not supported.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import storage
from wardlake.functions.labels import first_match
from wardlake.functions.parsing import PARSERS
from wardlake.functions.planning import prevent_inlining
from wardlake.functions.text import empty_to_null, is_blank, standard_name
from wardlake.operators.joins import lookup
from wardlake.scratch import Snapshot, snapshot
from wardlake.session import listing_settings, with_default_settings, shuffle_partitions
from wardlake.sources.datasets import rate_limited_reader

# Schema of a standard export, in header order.
EXPORT_COLUMNS = {
    "appointment_id": "bigint",
    "doctor_id": "bigint",
    "patient_id": "bigint",
    "department": "string",
    "city": "string",
    "status": "string",
    "gender": "string",
    "age": "string",
    "bill_amount": "string",
    "rating": "string",
    "wait_time_mins": "string",
    "visit_date": "string",
    "notes": "string",
}

# Matches a comma and the next field, which is either fully quoted or runs to the next comma.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# Matches any leading blank lines and captures the line after them.
_HEADER_PATTERN = r"\A(?: *+\r?\n)*+([^\n]*+)"
# Spark's placeholder for a null or empty partition value.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# With the default file open cost of 4 MB, each task would read only a few small exports.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
# Only file splits that start below this byte offset are searched for the header.
_HEAD_BYTES = 4 * 2**20


def _write_mounted(exports: DataFrame, folder: str, split_by: Sequence[str]) -> None:
    """Write exports directly to a mounted file system, grouped into a new directory per task.

    This avoids the overhead of Spark's writer, which needs a directory, a checksum file and often
    three `chmod` processes per export, and then commits the files sequentially.
    """

    # A nested function is serialized with the job, so executors do not need this package installed.
    def write_partition(batches: Iterable) -> Iterator:
        rows = (row for batch in batches for row in batch.to_pylist())
        temp_name = f".{uuid.uuid4().hex}"
        for path, file_rows in groupby(rows, itemgetter("path")):
            target = Path(folder, path)
            target.parent.mkdir(parents=True, exist_ok=True)
            # Write to a temporary file and rename it when complete, so task retries are safe.
            temp_path = target.with_name(temp_name)
            with temp_path.open("wb") as file:
                file.writelines((row["text"] or b"") + b"\n" for row in file_rows)
            temp_path.replace(target)
        yield from ()

    partition_dirs = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name))) for name in split_by
    ]
    task_dir = F.format_string(
        f"exports={uuid.uuid4().hex[:12]}-%d", F.spark_partition_id()
    )
    export_name = F.coalesce(
        empty_to_null(F.col("export")), F.lit(_NULL_PARTITION_NAME)
    )
    # Wrap and escape the name so it is not treated as a glob or as a hidden or compressed file.
    file_name = F.format_string(
        "=%s.csv", F.replace(export_name, F.lit("*"), F.lit("%2A"))
    )
    path = F.concat_ws("/", *partition_dirs, task_dir, file_name)
    files = exports.select(
        path.alias("path"), F.col("csv_text").cast("binary").alias("text")
    )
    write_df = files.sortWithinPartitions("path").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.save(format="noop", mode="append")


def unpack_exports(
    archive: DataFrame, folder: str, split_by: Sequence[str] = ()
) -> None:
    """Write each `csv_text` value in an archive table to a separate file under `folder`.

    Executors write the files below any `split_by` partition directories, as
    `exports=<task>/=<file_name>.csv` on a mounted file system and as one file per
    `export=<file_name>/` directory otherwise.
    """
    spark = archive.sparkSession
    # Escape `._COPYING_`, because Spark's readers skip directories with that suffix.
    export_name = F.replace(
        F.url_encode("file_name"), F.lit("._COPYING_"), F.lit("%2E_COPYING_")
    )
    exports = archive.select(*split_by, export_name.alias("export"), "csv_text")
    repartitioned = exports.repartition(shuffle_partitions(spark), "export")
    if local_path := storage.mounted_path(spark, folder):
        storage.make_folder(spark, folder)
        _write_mounted(repartitioned, local_path, split_by)
    else:
        repartitioned.write.mode("append").partitionBy(*split_by, "export").text(folder)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read the lines of all files under `folder`. Large files are split across tasks."""
    reader = rate_limited_reader(spark) if streaming else spark.read
    with with_default_settings(spark, listing_settings(spark)):
        lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        _strip_carriage_return(F.col("value")).alias("line"),
    )


def number_lines(lines: DataFrame) -> Snapshot:
    """Snapshot the output of `read_lines` with a `line_id` that preserves order within splits."""
    with with_default_settings(lines.sparkSession, SMALL_FILE_SETTINGS):
        return snapshot(lines.withColumn("line_id", F.monotonically_increasing_id()))


def _export_name(path: Column) -> Column:
    """Extract the file name passed to `unpack_exports`, falling back to the path's base name."""
    decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    name_from_file = empty_to_null(
        F.regexp_extract(decoded_path, r"/exports=[^/]+/=([^/]+)\.csv\z", 1)
    )
    name_from_dir = empty_to_null(
        F.regexp_extract(decoded_path, r"/export=([^/]+)/[^/]+\z", 1)
    )
    # Spark escapes the already URL-encoded partition value, so it needs an extra decode.
    original_name = F.url_decode(
        F.coalesce(name_from_file, F.url_decode(name_from_dir))
    )
    return F.coalesce(original_name, F.substring_index(decoded_path, "/", -1))


def with_header(numbered_lines: DataFrame) -> DataFrame:
    """Attach each file's first line to its rows as `header`, and drop blank lines.

    Output columns: file_name, header, line, is_header.
    """
    first_line = F.min(F.struct("split_start", "line_id", "line"))
    headers = (
        numbered_lines.filter(F.col("split_start") < _HEAD_BYTES)
        .groupBy("path")
        .agg(
            first_line["line_id"].alias("header_id"), first_line["line"].alias("header")
        )
        .withColumn("file_name", _export_name(F.col("path")))
    )
    is_header = (F.col("line_id") == F.col("header_id")).alias("is_header")
    non_blank_lines = numbered_lines.filter(~is_blank("line"))
    return lookup(non_blank_lines, headers, ["path"]).select(
        "file_name", "header", "line", is_header
    )


def parse_with_schema(
    lines: DataFrame, column_types: Mapping[str, str] = EXPORT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Parse the output of `with_header` against a schema into valid records and rejected lines.

    Each rejected line has a `reason`: `unknown_header` for a header that does not match the
    schema, `refused_file` for the records under such a header, `field_count`, or `wrong_type`.
    """
    schema = ", ".join(f"`{name}` string" for name in (*column_types, "_malformed"))
    record = F.from_csv(
        "line", schema, {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}
    )
    typed_cols = {
        name: F.col(name) if data_type == "string" else PARSERS[data_type](F.col(name))
        for name, data_type in column_types.items()
    }
    header_matches = F.col("header") == ",".join(column_types)
    reason = first_match(
        {
            "unknown_header": F.col("is_header"),
            "refused_file": ~header_matches,
            "field_count": F.isnotnull("_malformed"),
            "wrong_type": reduce(
                or_, [F.isnotnull(n) & v.isNull() for n, v in typed_cols.items()]
            ),
        }
    )
    parsed = (
        lines.filter(~(F.col("is_header") & header_matches))
        .withColumn("record", prevent_inlining(record))
        .select(*lines.columns, "record.*")
    )
    valid_df = parsed.filter(reason.isNull()).select(
        "file_name", *[value.alias(name) for name, value in typed_cols.items()]
    )
    rejected_df = parsed.filter(reason.isNotNull()).select(
        "file_name", "line", reason.alias("reason")
    )
    return valid_df, rejected_df


def _split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def map_fields_by_header(lines: DataFrame) -> DataFrame:
    """Parse each line from `with_header` into a `record` map keyed by standardized column name.

    Duplicate column names resolve to the first occurrence. Columns with an empty standardized name
    are dropped, as are lines whose field count differs from the header's. Header rows map every
    column to null.
    """
    header_names = F.col("headings")
    fields = F.col("fields")

    def build_map_entry(name: Column, index: Column) -> Column:
        value = F.when(
            ~F.col("is_header"), empty_to_null(_unquote(F.get(fields, index)))
        )
        should_include = (name != "") & (
            F.array_position(header_names, name) == index + 1
        )
        return F.when(should_include, F.struct(name, value))

    headers = lines.filter("is_header").select("header").distinct()
    parsed_headers = headers.withColumn(
        "headings", F.transform(_split_fields(F.col("header")), standard_name)
    )
    record = F.map_from_entries(
        F.array_compact(F.transform(header_names, build_map_entry))
    )
    return (
        lookup(lines, parsed_headers, ["header"])
        .withColumn("fields", prevent_inlining(_split_fields(F.col("line"))))
        .filter(F.size(fields) == F.size(header_names))
        .select("file_name", "is_header", record.alias("record"))
    )


def parse_by_header(archive: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Extract `column_names` as strings from each archived file, by standardized header name.

    The header is the file's first non-blank line. Duplicate column names resolve to the first
    occurrence, and missing columns are null. Records whose field count differs from the header's
    are dropped.
    """
    header = _strip_carriage_return(F.regexp_extract("csv_text", _HEADER_PATTERN, 1))
    body = F.regexp_replace("csv_text", _HEADER_PATTERN, "")
    field_indices = F.array(
        *[F.array_position("headings", name).cast("int") - 1 for name in column_names]
    )
    lines = (
        archive.withColumn(
            "headings", F.transform(_split_fields(header), standard_name)
        )
        .withColumns({"width": F.size("headings"), "places": field_indices})
        .select(
            "file_name", "width", "places", F.explode(F.split(body, "\n")).alias("line")
        )
    )
    values = [
        empty_to_null(_unquote(F.get("fields", F.col("places")[index]))).alias(name)
        for index, name in enumerate(column_names)
    ]
    # Rebalance before parsing to avoid skew, since one export may contain most of the lines.
    return (
        lines.hint("rebalance")
        .withColumn("line", _strip_carriage_return(F.col("line")))
        .filter(~is_blank("line"))
        .withColumn("fields", prevent_inlining(_split_fields(F.col("line"))))
        .filter(F.size("fields") == F.col("width"))
        .select("file_name", *values)
    )
