"""Tests that winnowing finds exactly the same n-gram matches as a brute-force search."""

import random
import re

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from wardlake.llm.decontamination import (
    find_benchmark_overlap,
    drop_contaminated,
    winnow,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_overlap(text, items, window_words):
    doc_words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(window_words, len(item))
        windows = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(doc_words) - length + 1):
            if tuple(doc_words[start : start + length]) in windows:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize(("window_words", "gram_words"), [(10, 5), (10, 1), (6, 8)])
def test_overlap_matches_brute_force(spark, window_words, gram_words):
    rng = random.Random(window_words)
    lengths = [4, 5, 7, 9, 10, 11, 30, 30, 30, 30, 30]
    items = [
        (index, generate_text(rng, length, 3)) for index, length in enumerate(lengths)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "Étoile"),
        (None, "no id"),
        items[6],
        (23, items[7][1]),
    ]
    rows = [(index, generate_text(rng, rng.randrange(400), 3)) for index in range(40)]
    rows += [(100 + index, f"{text}".upper()) for index, (_, text) in enumerate(items)]
    rows += [
        (50, None),
        (51, ""),
        (52, "étoile, Étoile_x"),
        (None, items[6][1]),
        rows[5],
        (5, "w"),
    ]
    overlap_df = find_benchmark_overlap(
        add_conflicting_columns(documents(spark, rows)),
        add_conflicting_columns(create_benchmark_df(spark, items)),
        window_words,
        gram_words,
    )
    expected = [
        (doc_id, *reference_overlap(text, items, window_words)) for doc_id, text in rows
    ]
    assert_rows_equal(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_finds_spans_at_start_and_end_of_long_text(spark):
    item = "a b c d e f g h i j k l"
    text = f"{item} {generate_text(random.Random(1), 200_000)} {item[2:]}"
    row = find_benchmark_overlap(
        documents(spark, [(1, text)]), create_benchmark_df(spark, [(7, item)])
    ).first()
    assert [tuple(span) for span in row.spans] == [(0, 12), (200_012, 200_023)]


def test_winnowing_selects_subset_of_ngrams_without_python_udfs(spark):
    docs = documents(spark, [(1, generate_text(random.Random(2), 7000))])
    fingerprints_df = winnow(docs.select(words_of(docs.text).alias("words")), {5: 6})
    assert 1800 < fingerprints_df.count() < 2200
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(fingerprints_df))


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "c"), (None, "x a b"), (2, None)])
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, "A, b")]))
    assert_rows_equal(
        clean_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in [(1, "c"), (2, None)]],
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
