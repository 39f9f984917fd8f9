"""Write web pages as WARC records in ZIP-packaged archives (WACZ), deduplicating large payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import storage
from wardlake.llm.archive_reader import ARCHIVE_FOLDER, INDEX_FOLDER
from wardlake.llm.batches import map_rows
from wardlake.llm.documents import materialize_for_join
from wardlake.llm.file_systems import resolve_file_system
from wardlake.llm.warc import format_record, format_cdxj_line, encode_target_uri
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 1000
# Roll over to a new archive at this size, or when the task's in-memory index reaches `INDEX_BYTES`.
TARGET_ARCHIVE_BYTES = 1 << 30
INDEX_BYTES = 1 << 25
WARC_NAME = "data.warc.gz"
MANIFEST_SCHEMA = "path string, records long"
PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All pages"}


def _add_member(
    package: zipfile.ZipFile, name: str, pieces: Iterable[bytes], method: int
) -> dict:
    """Stream a member into the ZIP file and return its resource entry for `datapackage.json`."""
    entry = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    entry.compress_type = method
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in pieces:
            member.write(chunk)
            digest.update(chunk)
    resource = {"name": name.rpartition("/")[2], "path": name, "bytes": entry.file_size}
    return resource | {"hash": f"sha256:{digest.hexdigest()}"}


def _fill_archive(
    package: zipfile.ZipFile, pages: Iterable[dict], captured_at: datetime, limit: int
) -> int:
    """Write pages until the archive or its index is full, and return the record count."""
    index, page_list = [], [PAGE_LIST_HEADER]

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for page in pages:
            record = format_record(page, captured_at)
            index.append(
                format_cdxj_line(
                    page, captured_at, WARC_NAME, offset, len(record)
                ).encode()
            )
            page_list.append(
                {"url": encode_target_uri(page["url"]), "ts": captured_at.isoformat()}
            )
            offset = offset + len(record)
            index_bytes = index_bytes + len(index[-1])
            yield record
            if offset >= limit or index_bytes >= INDEX_BYTES:
                return

    add_member = partial(_add_member, package, method=zipfile.ZIP_DEFLATED)
    resources = [
        add_member(
            ARCHIVE_FOLDER + WARC_NAME, iter_records(), method=zipfile.ZIP_STORED
        ),
        add_member(INDEX_FOLDER + "index.cdxj", sorted(index)),
        add_member(
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in page_list),
        ),
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    add_member("datapackage.json", [json.dumps(descriptor).encode()])
    return len(index)


def _write(
    folder: str, captured_at: datetime, limit: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        file_system, fs_folder = resolve_file_system(folder)
        file_system.create_dir(fs_folder)
        stream = file_system.open_output_stream(
            f"{fs_folder}/{name}", buffer_size=1 << 20
        )
        with stream, zipfile.ZipFile(stream, "w") as package:
            record_count = _fill_archive(
                package, chain([first_page], pages), captured_at, limit
            )
        yield f"{folder}/{name}", record_count


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return duplicate pages, with `refers_to` set to the largest page_id with the same content."""
    canonical = payloads.groupBy("content").agg(F.max("page_id").alias("refers_to"))
    return (
        lookup(payloads, canonical, ["content"], "inner")
        .filter("page_id < refers_to")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one record per row (page_id, url, html) to new archives in a folder on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest page_id is
    stored as a response and the others as revisits of it. Null html becomes an empty payload and
    a null url becomes about:blank. Duplicate rows produce duplicate records, and a row with a null
    page_id is always a response. Other columns are ignored.

    Each task attempt writes its own files. Spark commits a manifest of the files from successful
    attempts, so read the folder through `list_committed_archives`.
    """
    folder = storage.qualify_path(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    join_keys = ["page_id", "content"]
    is_large = F.col("payload_bytes") >= min_revisit_bytes
    stored_payload = F.when(F.isnull("refers_to"), F.col("payload"))
    write = partial(
        _write, folder, (captured_at or datetime.now()).astimezone(UTC), archive_bytes
    )
    with scratch_scope():
        revisits = materialize_for_join(
            _find_revisits(materialize(rows.filter(is_large).select(*join_keys)))
        )
        records = lookup(rows, revisits, join_keys).withColumns(
            {"payload_digest": F.sha1("payload"), "payload": stored_payload}
        )
        map_rows(records, write, MANIFEST_SCHEMA).write.mode("append").parquet(
            f"{folder}/manifest"
        )


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and number of `records` of each archive committed by `write_archives`."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
