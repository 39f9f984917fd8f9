"""Queries that run each operator on a full table in a data directory and summarize each row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bpe
from wardlake.llm.archive_reader import read_index, read_records
from wardlake.llm.archive_writer import write_archives, list_committed_archives
from wardlake.llm.chat import ChatFormat, compute_chat_digests, format_chats
from wardlake.llm.decontamination import find_benchmark_overlap
from wardlake.llm.embedding_dedup import embedding_groups
from wardlake.llm.line_dedup import remove_duplicate_lines
from wardlake.llm.quality import resample_by_quality
from wardlake.llm.simhash import assign_simhash_groups
from wardlake.llm.suffix_dedup import remove_duplicate_substrings
from wardlake.llm.toxicity import fit_toxicity, score_toxicity
from wardlake.scratch import ScratchFolder
from wardlake.sources.datasets import read_dataset

HOLDOUT_MODULUS = 5
CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def _array_size(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def documents_without_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs, count_as="n_lines_removed")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against good documents, and its sampling flag."""
    tables = [read_dataset(spark, data_dir, name) for name in ("documents", "labels")]
    return resample_by_quality(*tables).select("doc_id", "log_weight", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = assign_simhash_groups(read_dataset(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def build_token_report(docs: DataFrame) -> DataFrame:
    """Encode and decode each document, returning its token ids and digests of both results."""
    tokenizer = bpe.Tokenizer.from_file(CORPUS_TOKENIZER)
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return build_token_report(read_dataset(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it represents the group."""
    return embedding_groups(read_dataset(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs, labels = [
        read_dataset(spark, data_dir, name) for name in ("documents", "labels")
    ]
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _array_size("passages").alias("n_passages"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    tables = [
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    return find_benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back and summarize each record."""
    archive_dir = ScratchFolder(spark, "archives").path
    write_archives(read_dataset(spark, data_dir, "pages"), archive_dir)
    return read_records(read_index(list_committed_archives(spark, archive_dir))).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their tokens, and return digests of the result."""
    chat_format = ChatFormat(bpe.Tokenizer.from_file(CHAT_TOKENIZER))
    return compute_chat_digests(format_chats(turns, chat_format), chat_format)


def documents_without_duplicate_substrings(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and report counts and a digest per document."""
    return remove_duplicate_substrings(
        read_dataset(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
