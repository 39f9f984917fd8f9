"""Detect toxic passages as maximal scoring segments and use them to score documents.

1. Score each word by its log-odds of appearing in a toxic document, using a hierarchical Dirichlet
   prior: words are smoothed toward their prefix, prefixes toward the corpus (Monroe et al., 2008).
2. Find all maximal scoring segments in a single linear scan (Ruzzo and Tompa, 1999).
3. In clean text, top segment scores follow an extreme-value distribution (Karlin and Altschul,
   1990). Fit it to the clean examples to give each passage a p-value adjusted for document length.
   Logistic calibration converts the total surprisal of all passages into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import counts_to_offsets, changes, map_columns
from wardlake.llm.features import (
    MAX_EXAMPLES,
    Tokens,
    count_slots,
    aggregate_labels,
    sample_labelled_examples,
    mix64,
)
from wardlake.scratch import snapshot

NUM_BUCKETS = 1 << 20
STEM_BYTES = 5
PRIOR_STRENGTH = 5
# Soft threshold for log-odds: smaller values are mostly sampling noise from rare words.
NOISE_LOG_ODDS = 1.5
# Per-word score penalty. The extreme-value distribution requires a negative drift.
DRIFT = 0.03
# Sum scores as fixed-point integers so results do not depend on the other rows in a batch.
FIXED_POINT = 1 << 16
SIGNIFICANCE = 0.05
COPY_SHINGLE_WORDS = 5

SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: int, end: int, score: double>>"
)


class Segment(NamedTuple):
    """A span bounded by positive scores, with the cumulative sums before and after it."""

    first: int
    last: int
    low: int
    high: int
    lower_neighbour: int


def find_maximal_segments(lows: Sequence[int], highs: Sequence[int]) -> list[Segment]:
    """Find all maximal scoring segments from the cumulative sums around each positive score.

    Each segment links to the nearest earlier one with a smaller `low`, which keeps the scan linear.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(lows, highs, strict=True)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.low < low:
                if prev.high >= high:
                    break
                first, low = prev.first, prev.low
                del segments[prev_idx:]
            prev_idx = prev.lower_neighbour
        segments.append(Segment(first, last, low, high, prev_idx))
    return segments


def _words(texts: pa.Array) -> Tokens:
    return Tokens.of(pc.utf8_lower(texts), symbols=False)


def _hash_word_buckets(words: Tokens) -> list[np.ndarray]:
    """Return the hash buckets of each word's prefix and of the full word."""
    return [
        (words.hashes(size) % NUM_BUCKETS).view(np.int64) for size in (STEM_BYTES, None)
    ]


def _example_slots(portion: pa.RecordBatch) -> np.ndarray:
    """Return each example's distinct (level, bucket, label) slots, so repeated words count once."""
    words = _words(portion["text"])
    rows = words.rows()
    labels = portion["label"].to_numpy(zero_copy_only=False)
    slots = []
    for level, buckets in enumerate(_hash_word_buckets(words)):
        sorted_keys = np.sort(rows * NUM_BUCKETS + buckets)
        row, bucket = np.divmod(sorted_keys[changes(sorted_keys)], NUM_BUCKETS)
        slots.append(2 * (level * NUM_BUCKETS + bucket) + labels[row])
    return np.concatenate(slots)


class Lexicon:
    """Document frequencies of each prefix and word in the clean and toxic examples."""

    def __init__(self, slot_counts: np.ndarray):
        self._counts = slot_counts.astype(
            np.min_scalar_type(slot_counts.max())
        ).reshape(2, -1, 2)
        clean, toxic = self._counts[1].sum(0, float) + 1
        self._base_rate = toxic / (clean + toxic)

    def scores(self, words: Tokens, training_labels: np.ndarray | None) -> np.ndarray:
        """Score each word, using leave-one-out counts if `training_labels` is provided."""
        rate, left_out = self._base_rate, 0
        if training_labels is not None:
            left_out = np.eye(2)[training_labels[words.rows()].astype(int)]
        for counts, buckets in zip(
            self._counts, _hash_word_buckets(words), strict=True
        ):
            clean, toxic = (counts.take(buckets, 0).astype(float) - left_out).T
            rate = (toxic + PRIOR_STRENGTH * rate) / (clean + toxic + PRIOR_STRENGTH)
        log_odds = np.log(rate / (1 - rate) * (1 - self._base_rate) / self._base_rate)
        thresholded = log_odds - log_odds.clip(-NOISE_LOG_ODDS, NOISE_LOG_ODDS)
        return np.rint((thresholded - DRIFT) * FIXED_POINT).astype(np.int64)


def _segments(
    lexicon: Lexicon, texts: pa.Array, labels: pa.Array | None = None
) -> list:
    """Return each text's word count and maximal segments, with offsets in code points."""
    words = _words(texts)
    training_labels = None if labels is None else labels.to_numpy(zero_copy_only=False)
    scores = lexicon.scores(words, training_labels)
    prefix_sums = counts_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> list[int]:
        return (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()

    starts = to_char_offsets(words.starts[positive_idx])
    ends = to_char_offsets(words.starts[positive_idx] + words.lengths[positive_idx])
    lows = prefix_sums[positive_idx].tolist()
    highs = prefix_sums[positive_idx + 1].tolist()
    ranges = pairwise(np.searchsorted(positive_idx, words.bounds).tolist())
    segments = [
        [
            (
                starts[i + first] - offset,
                ends[i + last] - offset,
                (high - low) / FIXED_POINT,
            )
            for first, last, low, high, _ in find_maximal_segments(
                lows[i:j], highs[i:j]
            )
        ]
        for offset, (i, j) in zip(
            to_char_offsets(words.text_starts), ranges, strict=True
        )
    ]
    return [np.diff(words.bounds), segments]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model: n clean words average `rate * n * exp(-decay * s)` segments scoring above s."""

    rate: float
    decay: float

    def surprise(self, score: Column) -> Column:
        """Return the negative log of the expected segment count above `score`, given `n_words`."""
        return self.decay * score - F.log(self.rate * F.col("n_words"))

    def evidence(self) -> Column:
        """Return log1p of the sum of the positive surprisal values in `segments`."""
        gains = F.transform(
            "segments.score", lambda s: F.greatest(self.surprise(s), F.lit(0.0))
        )
        return F.log1p(F.aggregate(gains, F.lit(0.0), lambda acc, gain: acc + gain))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring. Model size is independent of corpus size."""

    lexicon: Lexicon
    extremes: ExtremeValueModel
    intercept: float
    slope: float


def _compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's minimum shingle hash, which its near-duplicates are likely to share."""
    words = _words(texts)
    rows, hashes = words.rows(), words.hashes()
    has_previous = np.diff(rows, prepend=-1) == 0
    shingles = hashes
    for _ in range(COPY_SHINGLE_WORDS - 1):
        shingles = mix64(hashes + has_previous * np.roll(shingles, 1))
    is_last = np.diff(rows, append=-1) != 0
    is_complete = is_last | (
        np.arange(len(rows)) - words.bounds[rows] >= COPY_SHINGLE_WORDS - 1
    )
    keys = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(keys, rows[is_complete], shingles[is_complete].view(np.int64))
    return [keys]


def _fit_extreme_value_model(segments_df: DataFrame) -> ExtremeValueModel:
    """Fit an exponential to clean segment scores by MLE, with a prior of one segment of score 1."""
    total = F.aggregate("segments.score", F.lit(0.0), lambda acc, score: acc + score)
    agg_exprs = [
        F.zeroifnull(F.sum(col)) + 1 for col in ("n_words", F.size("segments"), total)
    ]
    n_words, n_segments, total_score = (
        segments_df.filter(~F.col("toxic")).agg(*agg_exprs).first()
    )
    return ExtremeValueModel(rate=n_segments / n_words, decay=n_segments / total_score)


def _fit_calibration_curve(
    segments_df: DataFrame, null_model: ExtremeValueModel
) -> list[float]:
    """Fit a logistic regression of the label on the evidence, using a histogram of the examples."""
    evidence_bin = F.round(null_model.evidence(), 2).alias("level")
    bins = sorted(
        segments_df.groupBy(evidence_bin, F.col("toxic").cast("double"))
        .count()
        .collect()
    )
    # Two pseudo-observations keep the slope positive and finite under perfect separation.
    evidence, labels, counts = np.array([*bins, (0.0, 0.05, 1), (4.0, 0.95, 1)]).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (labels - probs)))
        weights += step / max(1.0, np.abs(step).max())
    return weights.tolist()


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on at most `max_examples` of the documents listed in `labels` (doc_id, toxic).

    Near-duplicates are reduced to about one per group, so their neutral words are not mistaken for
    evidence. Null labels are ignored, and a document is toxic if any of its labels is true.
    Without training examples, every text gets the same low score.
    """
    docs = _sanitize_utf8(docs)
    sampled_df = sample_labelled_examples(
        docs, aggregate_labels(labels, "toxic"), max_examples
    )
    keyed_df = map_columns(sampled_df, ["text"], _compute_minhash_keys, "copy_key long")
    deduped = snapshot(
        keyed_df.groupBy("copy_key", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    train_df = sample_labelled_examples(
        docs, deduped.rows.select("doc_id", "label"), max_examples
    )

    lexicon = Lexicon(count_slots(train_df, _example_slots, 4 * NUM_BUCKETS))
    labelled_df = train_df.withColumn("toxic", F.col("label"))
    scan = partial(_segments, lexicon)
    segments = deduped.advance(
        map_columns(labelled_df, ["text", "label"], scan, SEGMENTS_SCHEMA)
    )
    null_model = _fit_extreme_value_model(segments.rows)
    model = ToxicityModel(
        lexicon, null_model, *_fit_calibration_curve(segments.rows, null_model)
    )
    segments.discard()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return each document's toxicity probability and statistically significant passages.

    Scoring depends only on the text and needs no shuffle. Null and empty texts get the lowest
    score. Null and duplicate IDs pass through unchanged; other columns are ignored.

    Output columns: doc_id, score, passages (start and end in code points, score, p_value).
    """

    def with_p_value(segment: Column) -> Column:
        expected_count = F.exp(-model.extremes.surprise(segment.score))
        return segment.withField("p_value", -F.expm1(-expected_count))

    scan = partial(_segments, model.lexicon)
    log_odds = model.intercept + model.slope * model.extremes.evidence()
    passages = F.filter(
        F.transform("segments", with_p_value), lambda s: s.p_value <= significance
    )
    return map_columns(_sanitize_utf8(docs), ["text"], scan, SEGMENTS_SCHEMA).select(
        "doc_id",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        passages.alias("passages"),
    )
