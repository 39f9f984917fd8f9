"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.line_dedup import remove_duplicate_lines
from wardlake.llm.quality import drop_low_quality
from wardlake.llm.queries import build_token_report
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.scratch import snapshot_and_clean_up
from wardlake.sources.datasets import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null and empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, read_dataset(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute `n_chars`.

    Documents with no lines left are dropped. Rows with null or empty text or a null ID are kept.
    """
    deduplicated_df = remove_duplicate_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. All texts without words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text contains a benchmark n-gram. Rows with null text are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, with digests of the IDs and of the decoded text.

    Null text is treated as empty.
    """
    return build_token_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each output as Parquet to shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = snapshot_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
