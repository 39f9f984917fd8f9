"""Line deduplication removes shared blocks from the later of two aligned documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from wardlake.llm import line_dedup
from wardlake.llm.line_dedup import (
    find_common_lines,
    find_patience_matches,
    remove_duplicate_lines,
)


def test_patience_diff_anchors_on_unique_lines_then_aligns_gaps():
    assert find_patience_matches("xA}B}Cy", "C}A}B}z") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
    assert find_patience_matches("x}}y", "z}}w") == []


@settings(max_examples=300, deadline=None, database=None)
@given(ours=st.text("abcdefgh"), theirs=st.text("abcdefgh"))
def test_matches_are_equal_lines_in_order(ours, theirs):
    matches = find_patience_matches(ours, theirs)
    assert all(ours[i] == theirs[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(find_patience_matches(ours, ours)) == len(ours)


def test_ignores_blocks_below_min_length():
    assert find_common_lines("abXcYde", [3, 3, 9, 5, 9, 3, 3], "abcdZe", 6) == [0, 1]


def test_detects_moved_and_repeated_blocks():
    assert find_common_lines("deXabc", [3] * 6, "abcYde", 6) == [0, 1, 3, 4, 5]
    assert find_common_lines("XabYabZ", [3] * 7, "UabV", 6) == [1, 2, 4, 5]
    assert find_common_lines("XabY", [3] * 4, "UabVabW", 6) == [1, 2]


@settings(max_examples=500, deadline=None, database=None)
@given(ours=st.text("0123", max_size=14), theirs=st.text("01234", max_size=14))
def test_removes_only_common_blocks_and_leaves_remainders_below_min_length(
    ours, theirs
):
    line_lengths = list(map(int, ours))
    spans = combinations(range(len(ours) + 1), 2)
    blocks = [
        range(i, j)
        for i, j in spans
        if ours[i:j] in theirs and sum(line_lengths[i:j]) >= 4
    ]
    removed = set(find_common_lines(ours, line_lengths, theirs, 4))
    assert removed <= set().union(*blocks)
    assert all(
        sum(line_lengths[i] for i in block if i not in removed) < 4 for block in blocks
    )


@pytest.mark.parametrize("least", [1, 100])
def test_rare_line_candidates_match_all_pairs_alignment(spark, least):
    rng = random.Random(1)
    texts = [
        [generate_text(rng, rng.randint(3, 25)) for _ in range(12)] for _ in range(40)
    ]
    for _ in range(40):
        source, target, pos = rng.choice(texts), rng.choice(texts), rng.randrange(12)
        target[pos:pos] = source[rng.randrange(12) :][: rng.randint(1, 4)]
    expected = []
    for doc_id, lines in enumerate(texts):
        line_lengths = list(map(len, lines))
        removed = {
            pos
            for other in texts[:doc_id]
            for pos in find_common_lines(lines, line_lengths, other, least)
        }
        remaining_lines = [line for pos, line in enumerate(lines) if pos not in removed]
        expected.append((doc_id, "\n".join(remaining_lines), len(removed)))
    docs_df = documents(spark, enumerate(map("\n".join, texts)))
    assert sum(row[2] for row in expected) > 30
    assert_rows_equal(remove_duplicate_lines(docs_df, least, count_as="lost"), expected)


def test_keeps_short_lines_only_in_first_document_regardless_of_frequency(spark):
    rng = random.Random(1)
    texts = [
        [generate_text(rng, 1, rng.choice([5, 400])) for _ in range(10)]
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        remaining_lines = [line for line in lines if line not in seen]
        expected.append(
            (doc_id, "\n".join(remaining_lines), len(lines) - len(remaining_lines))
        )
        seen.update(lines)
    docs_df = documents(spark, enumerate(map("\n".join, texts)))
    assert_rows_equal(remove_duplicate_lines(docs_df, count_as="lost"), expected)


def test_removes_blank_lines_only_within_common_blocks(spark):
    rows = [(1, "a\n\nb"), (2, "c\n\nd"), (3, "e\na\n\nb\nf")]
    assert_rows_equal(
        remove_duplicate_lines(documents(spark, rows)), [*rows[:2], (3, "e\nf")]
    )


def test_keeps_frequent_passage_only_in_first_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARE_PAIRS", 20)
    passage = f"{'a' * 60}\n\n{'b' * 60}"
    rows = [(n, f"Hello\nown {n}\n{passage}\nend {n}") for n in range(300)]
    expected = [rows[0], *[(n, f"own {n}\nend {n}") for n in range(1, 300)]]
    assert_rows_equal(remove_duplicate_lines(documents(spark, rows)), expected)


def test_detects_frequent_passage_whose_lines_first_occur_separately(spark):
    first, second = "a" * 60, "b" * 60
    rows = [
        (0, first),
        (1, second),
        *[(n, f"own {n}\n{first}\n{second}") for n in range(2, 30)],
    ]
    docs_df = documents(spark, rows)
    expected_tail = [(n, f"own {n}") for n in range(3, 30)]
    assert_rows_equal(
        remove_duplicate_lines(docs_df), [*rows[:2], (2, "own 2"), *expected_tail]
    )
    assert_rows_equal(
        remove_duplicate_lines(docs_df, min_block_chars=100),
        [*rows[:3], *expected_tail],
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    line = "é" * 100
    long_text = "\n".join(map(str, range(50_000)))
    unchanged = [
        (1, line),
        (1, line),
        (None, line),
        (4, None),
        (5, ""),
        (6, ""),
        (7, long_text),
    ]
    rows = [
        *unchanged,
        (2, line),
        *[(3, f"x\n {line}\r\ny")] * 2,
        (8, f"z\n{long_text}"),
    ]
    deduped_df = remove_duplicate_lines(
        add_conflicting_columns(documents(spark, rows)), drop_emptied=True
    )
    expected = [*unchanged, (3, "x\ny"), (3, "x\ny"), (8, "z")]
    assert_rows_equal(
        deduped_df, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).count() == 0
