"""Read web archives that are packaged as ZIP files (WACZ), without extracting them.

Each step returns a DataFrame: list members from the ZIP directories, locate records from the CDXJ
indexes among those members, then fetch record content with range reads. Filter the index to fetch
only selected records. Large archives are split across multiple tasks.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.batches import map_rows
from wardlake.llm.file_systems import resolve_file_system
from wardlake.llm.warc import RECORD_SCHEMA, parse_record
from wardlake.llm.zip_directory import DEFLATED, STORED, iter_members
from wardlake.scratch import materialize
from wardlake.session import shuffle_partitions

ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Size of the archive split assigned to one task, and the chunk size for each read.
SPLIT_BYTES = 1 << 25
FETCH_BYTES = 1 << 20


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"Cannot read the archive {path}: {error}") from error


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every WACZ file in a folder, without reading any content."""
    reader = spark.read.format("binaryFile")
    return reader.load(
        folder, pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def _iter_members(archives: Iterator[dict]) -> Iterator[tuple]:
    for archive in archives:
        with _open_archive(archive["path"]) as file:
            rows = [
                (archive["path"], *member, _is_index(member.name))
                for member in iter_members(file)
            ]
            if not any(is_index for *_, is_index in rows):
                raise ValueError("It holds no CDXJ index")
        yield from rows


def _is_index(name: str) -> bool:
    return name.startswith(INDEX_FOLDER) and name.endswith(INDEX_SUFFIXES)


def _repartition_by_keys(df: DataFrame, *keys) -> DataFrame:
    """Repartition with an explicit count, as Spark would use too few tasks for such small input."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def list_members(archives: DataFrame) -> DataFrame:
    """List the ZIP members of each distinct archive `path`, skipping null paths.

    Columns: path, name, method, offset, size, is_index.
    """
    paths = _repartition_by_keys(archives.select("path").dropna(), "path").distinct()
    schema = (
        "path string, name string, method int, offset long, size long, is_index boolean"
    )
    return map_rows(paths, _iter_members, schema)


class _ZipMemberReader(io.RawIOBase):
    """Stream the content of a stored or deflated ZIP member in chunks."""

    def __init__(self, file: pa.NativeFile, member: dict):
        if member["method"] not in (STORED, DEFLATED):
            raise ValueError(f"{member['name']} is neither stored nor deflated")
        self._packed = file.get_stream(member["offset"], member["size"])
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if member["method"] else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b"" if self._inflater else self._packed.read(len(buffer))
        while self._inflater and not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                FETCH_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise EOFError("A deflated member ends too early")
        buffer[: len(data)] = data
        return len(data)


def _iter_index_lines(indexes: Iterator[dict]) -> Iterator[tuple]:
    for index in indexes:
        with _open_archive(index["path"]) as file:
            reader = io.BufferedReader(_ZipMemberReader(file, index), FETCH_BYTES)
            for line in gzip.open(reader) if index["name"].endswith(".gz") else reader:
                if line.strip() and not line.startswith(b"!meta "):
                    yield index["path"], line.decode(errors="replace")


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its absolute byte range in the ZIP file.

    An entry outside a stored (uncompressed) member fails the job, as it cannot be range-read.
    Columns: path, url, captured, mime, offset, length.
    """
    members = materialize(list_members(archives))
    indexes = _repartition_by_keys(members.filter("is_index"), "path", "name")
    lines = map_rows(indexes, _iter_index_lines, "path string, line string")
    parts = F.split("line", " ", 3)
    schema = "url string, mime string, filename string, offset string, length string"
    entries = lines.select(
        "path",
        F.get(parts, 1).alias("captured"),
        F.from_json(F.get(parts, 2), schema).alias("at"),
    ).withColumn("name", F.concat(F.lit(ARCHIVE_FOLDER), "at.filename"))

    rel_offset = F.col("at.offset").try_cast("long")
    length = F.col("at.length").try_cast("long")
    is_readable = (F.col("method") == STORED) & rel_offset.between(
        0, F.col("size") - length
    )
    error_msg = F.format_string(
        "%s: an entry lies outside the stored member %s", "path", "name"
    )
    offset = F.when(is_readable, F.col("offset") + rel_offset).otherwise(
        F.raise_error(error_msg)
    )
    return entries.join(members, ["path", "name"], "left").select(
        "path",
        "at.url",
        "captured",
        "at.mime",
        offset.alias("offset"),
        length.alias("length"),
    )


def _iter_records(entries: Iterator[dict]) -> Iterator[tuple]:
    for path, archive_entries in groupby(entries, itemgetter("path")):
        with _open_archive(path) as file:
            for _, batch in groupby(
                archive_entries, lambda entry: entry["offset"] // FETCH_BYTES
            ):
                ranges = [
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in batch
                ]
                base_offset = ranges[0][0]
                data = file.read_at(
                    max(end for _, end in ranges) - base_offset, base_offset
                )
                for start, end in ranges:
                    yield path, start, *parse_record(
                        data[start - base_offset : end - base_offset]
                    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records referenced by `read_index` rows, coalescing nearby range reads.

    Revisit records have no payload; their size and digest come from their headers. A corrupt
    archive fails the job with an error that includes its path.

    Columns: path, offset, record_type, url, page_id, refers_to, payload_digest, payload_bytes,
    headers, http_headers, payload.
    """
    ranges = index.select("path", "offset", "length")
    splits = _repartition_by_keys(
        ranges, "path", F.floor(F.col("offset") / split_bytes)
    )
    schema = f"path string, offset long, {RECORD_SCHEMA}"
    return map_rows(
        splits.sortWithinPartitions("path", "offset"), _iter_records, schema
    )
