"""Check segments against brute force and scores against held-out labels. Insults are synthetic."""

import random
from itertools import accumulate, combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import create_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from wardlake.llm.queries import toxic_documents
from wardlake.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from wardlake.sources.datasets import read_dataset


def reference_segments(
    prefix_sums: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the shortest maximum-scoring segment, then recurse to its left and right."""
    spans = [
        (i, j)
        for i, j in combinations(range(start, end + 1), 2)
        if prefix_sums[j] > prefix_sums[i]
    ]
    if not spans:
        return []
    i, j = max(
        spans,
        key=lambda span: (
            prefix_sums[span[1]] - prefix_sums[span[0]],
            span[0] - span[1],
        ),
    )
    return [
        *reference_segments(prefix_sums, start, i),
        (i, j),
        *reference_segments(prefix_sums, j, end),
    ]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@settings(max_examples=500, deadline=None, database=None)
@given(scores=st.lists(st.integers(-5, 4), max_size=30))
def test_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    spans = [
        (positive_indices[segment.first], positive_indices[segment.last] + 1)
        for segment in segments
    ]
    assert spans == reference_segments(prefix_sums, 0, len(scores))


def test_finds_all_toxic_passages_in_long_text_and_scores_edge_cases_low(spark):
    rng = random.Random(1)
    insult = "Grumblewart snorkface grumblepox"
    rows = [
        (n, f"{generate_text(rng, 80, 200)} {insult if n % 10 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    train_df = add_conflicting_columns(
        documents(spark, [*rows, rows[0], (400, None), (None, insult)])
    )
    model = fit_toxicity(
        train_df, add_conflicting_columns(create_labels_df(spark, labels))
    )

    long_text = f"é {generate_text(rng, 100_000, 200)} {insult}, {generate_text(rng, 100_000, 200)} {insult.upper()}!"
    texts = [long_text, "grumblenose snorkfeet", generate_text(rng, 500, 200), "", None]
    scored_df = score_toxicity(
        add_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    toxic_row, unseen_row, *clean_rows = scored_df.orderBy("doc_id").collect()
    assert [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == [insult, insult.upper()]
    assert min(toxic_row.score, unseen_row.score) > 0.5
    assert all(0 < row.score < 0.1 and not row.passages for row in clean_rows)


def test_meets_accuracy_and_recall_thresholds_on_held_out_labels(spark, medium_dir):
    scored_df = toxic_documents(spark, medium_dir).filter("held_out")
    rows = scored_df.join(read_dataset(spark, medium_dir, "labels"), "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.93 * len(rows)
    assert sum(row.predicted & row.toxic for row in rows) >= 0.6 * sum(
        row.toxic for row in rows
    )


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert score_toxicity(documents(spark, [(None, "a b")]), model).first().score < 0.5
    assert score_toxicity(documents(spark, []), model).count() == 0
