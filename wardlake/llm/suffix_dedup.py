"""Deduplicate long substrings in a corpus by ranking its suffixes, keeping the first occurrence.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
The ranks come from `prefix_doubling`. Two kinds of text skip the sort without changing the
result: exact duplicates of an earlier document, and substrings whose minimizer occurs only once,
since those cannot be repeated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    to_byte_strings,
    map_columns,
    flatten_bytes,
    map_batches,
    split_text_batches,
)
from wardlake.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    build_exact_duplicate_index,
    join_detail_column,
)
from wardlake.llm.minimizers import find_minimizer_spans
from wardlake.llm.prefix_doubling import find_repeated_positions
from wardlake.scratch import snapshot_and_clean_up, snapshot
from wardlake.session import with_default_settings

MIN_BYTES = 100
INITIAL_BYTES = 32
# Each pass is materialized, so its shuffle files can be deleted once it completes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _scan_minimizers(min_bytes: int, batches: Batches) -> Iterator[list]:
    """Yield each span's minimizer key and byte range, and whether it is `known` to repeat.

    Only a minimizer's first span in a batch needs to be compared across batches. The remaining
    spans get salted keys, which spreads a very common passage over all tasks.
    """
    for batch in split_text_batches(batches):
        data, bounds = flatten_bytes(batch["text"])
        row, start, end, minimizer, is_repeated = find_minimizer_spans(
            data, bounds, min_bytes, min_bytes // 3 + 1
        )
        _, first_idx, counts = np.unique(
            minimizer, return_index=True, return_counts=True
        )
        keys = minimizer + start
        is_known_repeat = np.ones(len(row), bool)
        keys[first_idx], is_known_repeat[first_idx] = minimizer[first_idx], is_repeated[
            first_idx
        ] | (counts > 1)
        ranges = start - bounds[row], end - bounds[row] + min_bytes - 1
        yield [keys, is_known_repeat, batch["doc_id"].take(row), *ranges]


def _find_candidate_ranges(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return candidate byte ranges that cover every occurrence of every repeated substring."""
    schema = "key long, known boolean, doc_id long, start int, end int"
    # The keys depend on row order, so sort to keep task retries deterministic.
    sorted_docs = docs.dropna().sortWithinPartitions("doc_id", "text")
    minimizer_spans = map_batches(
        sorted_docs, partial(_scan_minimizers, min_bytes), schema
    )
    has_duplicate_key = F.count("*").over(Window.partitionBy("key")) > 1
    return minimizer_spans.withColumn(
        "suspect", F.col("known") | has_duplicate_key
    ).filter("suspect")


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping [start, end) ranges into a sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _extract_span_bytes(batches: Batches) -> Iterator[list]:
    for batch in split_text_batches(batches):
        columns = batch["doc_id"].to_pylist(), to_byte_strings(batch["text"])
        fragments = [
            (doc_id, span["start"], text[span["start"] : span["end"]])
            for doc_id, text, spans in zip(
                *columns, batch["spans"].to_pylist(), strict=True
            )
            for span in spans
        ]
        yield list(zip(*fragments, strict=True))


def _find_spans(docs: DataFrame, min_bytes: int, initial_bytes: int) -> DataFrame:
    duplicate_index = build_exact_duplicate_index(
        docs, n_bytes=F.octet_length("text")
    ).rows
    is_original = F.col("doc_id") == F.col("original")
    originals = duplicate_index.filter(is_original).select(*DOCUMENT_KEY)
    candidate_spans = _merge_ranges_by_document(_find_candidate_ranges(docs, min_bytes))
    candidates = snapshot(candidate_spans.join(originals, "doc_id"))
    texts = select_keyed_texts(docs).join(candidates.rows, list(DOCUMENT_KEY))
    fragments = candidates.advance(
        map_batches(texts, _extract_span_bytes, "doc_id long, start int, text binary")
    )

    repeated_runs = find_repeated_positions(fragments.rows, min_bytes, initial_bytes)
    duplicate_spans = _merge_ranges_by_document(
        repeated_runs.withColumn("end", F.col("end") + min_bytes - 1)
    )
    full_text_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
    )
    exact_duplicates = duplicate_index.filter(
        ~is_original & (F.col("n_bytes") >= min_bytes)
    )
    return originals.join(duplicate_spans, "doc_id").union(
        exact_duplicates.select(*DOCUMENT_KEY, full_text_span)
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, initial_bytes: int = INITIAL_BYTES
) -> DataFrame:
    """Find the maximal byte ranges covered by substrings of `min_bytes` that also occur earlier.

    Earlier means in a smaller doc_id, or at a lower offset in the same text. `initial_bytes` is the
    prefix length of the first sort and does not affect the result.

    Columns: doc_id, text_hash, spans. Documents without duplicate spans are omitted.
    """
    if min(min_bytes, initial_bytes) < 1:
        raise ValueError("Strings need at least one byte")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with with_default_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return snapshot_and_clean_up(
            docs.sparkSession, partial(_find_spans, docs, min_bytes, initial_bytes)
        ).rows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    deduplicated_texts = []
    for text, doc_spans in zip(to_byte_strings(texts), spans.to_pylist(), strict=True):
        bounds = [
            0,
            *[offset for span in doc_spans for offset in span.values()],
            len(text),
        ]
        deduplicated_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return [spans, deduplicated_texts]


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, initial_bytes: int = INITIAL_BYTES
) -> DataFrame:
    """Remove the spans from `find_duplicate_spans` and return each row's remaining bytes as `kept`.

    A span may end inside a character, so the result may not be valid UTF-8. Null text is treated as
    empty. Rows with the same id and text count as one document and get the same result. Rows with a
    null id, or with an additional text under the same id, cannot be ordered: they are left intact
    and do not affect other rows. Other columns are ignored.

    Columns: doc_id, n_bytes, spans, kept.
    """
    texts = docs.select("doc_id", "text")
    texts_with_spans, _ = join_detail_column(
        texts, find_duplicate_spans(texts, min_bytes, initial_bytes), "spans"
    )
    texts_with_sizes = texts_with_spans.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "spans": F.coalesce("spans", F.array()),
        }
    )
    output_schema = "spans array<struct<start: int, end: int>>, kept binary"
    return map_columns(
        texts_with_sizes, ["text", "spans"], _remove_spans, output_schema
    )
