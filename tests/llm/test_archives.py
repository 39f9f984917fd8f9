"""Tests for archive round trips and for reading archives written by other tools."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import add_conflicting_columns
from wardlake.llm.archive_reader import find_archives, read_index, read_records
from wardlake.llm.archive_writer import write_archives, list_committed_archives
from wardlake.llm.zip_directory import iter_members


def create_pages_df(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows).repartition(
        2
    )


def write_external_archive(path, warc_compression=zipfile.ZIP_STORED):
    """Write an archive with two synthetic WARC files (plain and gzipped) and a gzipped index."""
    index_lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as archive:
        for name, compress in (("a.warc", bytes), ("b.warc.gz", gzip.compress)):
            header = (
                f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n {len(name)}"
            )
            record = compress(f"{header}\r\n\r\n{name}\r\n\r\n".encode())
            archive.writestr(f"archive/{name}", b"skip" + record, warc_compression)
            index_entry = {
                "url": name,
                "filename": name,
                "offset": "4",
                "length": str(len(record)),
            }
            index_lines.append(f"key 2024 {json.dumps(index_entry)}")
        compressed_index = b"".join(
            gzip.compress(f"{line}\n".encode()) for line in index_lines
        )
        archive.writestr("indexes/index.cdx.gz", compressed_index)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"first member", "é/b": b"", "c": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06 is no end record in this comment"
        for name, content in contents.items():
            archive.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    members = iter_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.size] for m in members} == contents
    with pytest.raises(ValueError, match="no end record"):
        list(iter_members(pa.BufferReader(data[:-1])))


def test_round_trip_preserves_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0" * 300_000
    rows = [
        (1, "http://a/é b\r\nX: y", large_html),
        (9, None, large_html),
        (1, "u", large_html),
    ]
    rows += [(None, "", large_html), (2, "!u", small_html), (3, "u", small_html)]
    rows += [(4, "u", None), (4, "u", None), (-5, "u", warc_like_html)]
    output_dir = str(tmp_path / "two words")
    write_archives(
        add_conflicting_columns(create_pages_df(spark, rows)),
        output_dir,
        archive_bytes=700,
    )
    # Simulate an orphaned file left by a failed task.
    (tmp_path / "two words" / "lost.wacz").write_bytes(b"PK")

    archives_df = list_committed_archives(spark, output_dir)
    paths = [row.path.removeprefix("file:") for row in archives_df.collect()]
    assert len(paths) > 2 and not any(zipfile.ZipFile(path).testzip() for path in paths)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, None) if page_id == 1 else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(
        read_records(read_index(archives_df), split_bytes=300).select(*columns),
        expected,
    )


def test_reads_selected_records_from_external_archive(spark, tmp_path):
    write_external_archive(tmp_path / "other.wacz")
    index_df = read_index(find_archives(spark, str(tmp_path)))
    assert_rows_equal(
        read_records(index_df).select("payload"), [(b"a.warc",), (b"b.warc.gz",)]
    )
    assert_rows_equal(
        read_records(index_df.filter("url = 'a.warc'")).select("payload"),
        [(b"a.warc",)],
    )


def test_rejects_deflated_warc_file(spark, tmp_path):
    write_external_archive(tmp_path / "other.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="outside the stored member"):
        read_index(find_archives(spark, str(tmp_path))).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path))
    assert (
        read_records(read_index(list_committed_archives(spark, str(tmp_path)))).count()
        == 0
    )
