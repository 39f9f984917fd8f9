"""Helpers for joining per-document results back to the source rows.

A documents table has an integer `doc_id` and a `text` column. Results are keyed by id and text
hash, so different texts remain distinguishable even when their ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.planning import prevent_inlining
from wardlake.operators.joins import lookup
from wardlake.scratch import Snapshot, snapshot

DOCUMENT_KEY = ("doc_id", "text_hash")
# Broadcast results up to this in-memory size, estimated from row and array element counts.
MAX_BROADCAST_BYTES = 1 << 26
ROW_BYTES, ELEMENT_BYTES = 128, 32


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, text_hash and text, dropping other columns to avoid name collisions."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def build_exact_duplicate_index(docs: DataFrame, **extra_cols: Column) -> Snapshot:
    """Materialize one row per doc_id, with `original` set to the smallest id with the same text.

    Rows with a null id or text are dropped. If an id has multiple texts, the one with the
    smallest hash is used. Output columns: doc_id, text_hash, the `extra_cols`, original.
    """
    metadata = F.struct(
        "text_hash",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    metadata_df = (
        select_keyed_texts(docs)
        .dropna()
        .select("doc_id", prevent_inlining(metadata).alias("facts"))
    )
    deduplicated_df = metadata_df.groupBy("doc_id").agg(F.min("facts").alias("facts"))
    index = snapshot(deduplicated_df.select("doc_id", "facts.*"))
    canonical_ids = index.rows.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return index.advance(lookup(index.rows, canonical_ids, ["digest"]).drop("digest"))


def materialize_for_join(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Materialize a narrow DataFrame and add a size-based hint for joining it to documents.

    Uses a broadcast join up to `MAX_BROADCAST_BYTES`, and a shuffle sort-merge join above that.
    """
    materialized = snapshot(
        df, elements=F.sum(F.size(array_col) if array_col else F.lit(0))
    )
    estimated_bytes = ROW_BYTES * materialized.count + ELEMENT_BYTES * (
        materialized.metrics["elements"] or 0
    )
    return materialized.rows.hint(
        "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"
    )


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the condition that joins `docs` to `keys` on doc_id (null-safe) and text hash."""
    hash_matches = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose key appears in `rejected_df`, preserving all columns."""
    keys = materialize_for_join(rejected_df.select(*DOCUMENT_KEY))
    return docs.join(keys, document_join_condition(docs, keys), "left_anti")


def join_detail_column(
    docs: DataFrame, details: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left join `column` from `details` under an unused alias; return the result and the alias."""
    alias = column
    while alias in map(str.lower, docs.columns):
        alias += "_"
    lookup_df = materialize_for_join(
        details.select(*DOCUMENT_KEY, F.col(column).alias(alias)), alias
    )
    return (
        docs.join(lookup_df, document_join_condition(docs, lookup_df), "left").select(
            docs["*"], alias
        ),
        alias,
    )
