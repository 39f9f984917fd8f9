"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one for the target and one
for the raw corpus. A document's importance weight is its likelihood ratio. Taking the top k log
weights after adding Gumbel noise samples without replacement in proportion to the weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import counts_to_offsets, map_columns
from wardlake.llm.documents import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from wardlake.llm.features import (
    MAX_EXAMPLES,
    Tokens,
    count_slots,
    aggregate_labels,
    sample_labelled_examples,
    mix64,
)
from wardlake.operators.ordered import SumBefore, scan_groups
from wardlake.scratch import snapshot

NUM_HASH_BUCKETS = 1 << 14
# Additive smoothing for each target bucket, scaled proportionally for the raw corpus, so a bucket
# that is rare in both has a ratio near one.
PSEUDO_COUNT = 50
# Log ratios are summed as fixed-point integers, so weights do not depend on other rows in a batch.
FIXED_POINT = 1 << 24
# Standard errors added to the estimated share of good documents, to err towards keeping more.
GOOD_SHARE_MARGIN = 2.0


def _hash_ngram_buckets(tokens: Tokens) -> np.ndarray:
    """Return a two-row array of hash buckets: one for each token, one for the bigram it ends.

    Bigrams that repeat a token or the preceding bigram share one bucket. Spreading them over all
    buckets would hide degenerate repetition in a text.
    """
    hashes = tokens.hashes()
    positions = np.arange(len(hashes)) - tokens.bounds[tokens.rows()]
    prev_hashes = np.where(positions > 0, np.roll(hashes, 1), np.uint64(1))
    bigrams = mix64(prev_hashes) + hashes
    bigrams[
        (hashes == prev_hashes) | (positions > 2) & (bigrams == np.roll(bigrams, 2))
    ] = 0
    return (np.stack([hashes, bigrams]) % NUM_HASH_BUCKETS).view(np.int64)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts to build the corpus's generative model."""

    def compute_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return _hash_ngram_buckets(Tokens.of(batch["text"], symbols=True)).ravel()

    return count_slots(docs.select("text"), compute_buckets, NUM_HASH_BUCKETS)


def with_log_weights(
    docs: DataFrame, target_counts: np.ndarray, raw_counts: np.ndarray
) -> DataFrame:
    """Replace `text` with its `log_weight`, given the `count_ngrams` results for both corpora."""
    scaled_raw_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + PSEUDO_COUNT) / (scaled_raw_counts + PSEUDO_COUNT)
    )
    fixed_point_ratios = np.rint(log_ratios * FIXED_POINT).astype(np.int64)

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        tokens = Tokens.of(texts, symbols=True)
        prefix_sums = counts_to_offsets(
            fixed_point_ratios[_hash_ngram_buckets(tokens)].sum(0)
        )
        return [np.diff(prefix_sums[tokens.bounds]) / FIXED_POINT]

    return map_columns(docs, ["text"], compute_log_weights, "log_weight double")


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample exactly k of the distinct documents by `log_weight` and flag them as `kept`.

    The noise is derived from a document hash, so task retries are deterministic. The ranking is
    partitioned because k may cover most of the corpus.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    perturbed = weighted_docs.withColumn(
        "behind", F.log(-F.log(uniform)) - F.col("log_weight")
    )
    ranked = scan_groups(
        perturbed, [], ["behind", *DOCUMENT_KEY], ahead=SumBefore(F.lit(1))
    )
    return ranked.select(*weighted_docs.columns, (F.col("ahead") < k).alias("kept"))


def _estimate_good_share(docs: DataFrame, num_docs: int, labels: DataFrame) -> float:
    """Estimate the share of good documents from the labels. Return 1 if none is labelled good."""
    label_counts = docs.join(labels, "doc_id").agg(F.count("*"), F.count_if("label"))
    num_labelled, num_good = label_counts.first()
    if not num_good:
        return 1.0
    share = num_good / num_labelled
    return share + GOOD_SHARE_MARGIN * math.sqrt(
        share * (1 - share) * (1 / num_labelled - 1 / num_docs)
    )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep_share: float | None = None,
    seed: int = 0,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Weight and sample documents by similarity to those marked good in `labels` (doc_id, quality).

    The target model is fitted on at most `max_examples` good documents and the raw model on all
    documents. `keep_share` defaults to the share of good documents estimated from the labels. The
    log weight is 0 for texts without tokens, and for all texts if none is labelled good. Null
    labels are ignored. Returns one row per distinct doc_id and text, including nulls. Other columns
    are ignored.

    Columns: doc_id, text_hash, log_weight, kept.
    """
    doc_labels = aggregate_labels(labels, "quality")
    target_counts = count_ngrams(
        sample_labelled_examples(docs, doc_labels.filter("label"), max_examples)
    )
    weighted = snapshot(
        with_log_weights(
            select_keyed_texts(docs), target_counts, count_ngrams(docs)
        ).distinct()
    )
    if keep_share is None:
        keep_share = _estimate_good_share(weighted.rows, weighted.count, doc_labels)
    return gumbel_top_k(weighted.rows, round(keep_share * weighted.count), seed)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, keep_share: float | None = None
) -> DataFrame:
    """Keep the rows sampled by `resample_by_quality`, preserving all columns."""
    return exclude_documents(
        docs, resample_by_quality(docs, labels, keep_share).filter(~F.col("kept"))
    )
