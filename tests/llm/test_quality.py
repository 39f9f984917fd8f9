"""Importance resampling selects documents similar to the target and samples by weight."""

import math
import random

from pyspark.sql import functions as F

from tests.frames import create_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from wardlake.llm.quality import drop_low_quality, gumbel_top_k, resample_by_quality
from wardlake.sources.datasets import read_dataset


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def test_resampling_agrees_with_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_dataset(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    eval_df = resample_by_quality(docs_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    retention_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.4


def test_samples_exactly_k_rows_in_proportion_to_weight(spark, slicing_spark):
    def sample_doc_ids(session) -> set[int]:
        rows = [(n, 0, math.log(3) * (n % 2)) for n in range(40_000)]
        weighted_df = create_df(
            session, "doc_id long, text_hash long, log_weight double", rows
        )
        return {
            row.doc_id
            for row in gumbel_top_k(weighted_df, 1000).filter("kept").collect()
        }

    sample = sample_doc_ids(spark)
    assert len(sample) == 1000 and 700 < sum(n % 2 for n in sample) < 790
    assert sample_doc_ids(slicing_spark) == sample


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rng = random.Random(1)
    # The spam text is synthetic test data.
    rows = [(n, generate_text(rng, 200, 50)) for n in range(20)] + [
        (20, "BUY!! " * 2000)
    ] * 2
    rows += [
        (21, None),
        (22, ""),
        (None, rows[0][1]),
        rows[1],
        (23, generate_text(rng, 300_000, 50)),
    ]
    labels_df = create_labels_df(
        spark, [*[(n, 1) for n in range(10)], (1, 1), (2, None), (None, 0), (99, 0)]
    )
    docs_df = add_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(
        docs_df, add_conflicting_columns(labels_df), keep_share=24 / 25
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == sorted(
        str(doc_id) for doc_id, _ in rows if doc_id != 20
    )


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(
            documents(spark, [(1, "a"), (2, None)]), create_labels_df(spark, [])
        ).count()
        == 2
    )
    assert (
        drop_low_quality(
            documents(spark, []), create_labels_df(spark, [(1, 1)])
        ).count()
        == 0
    )
