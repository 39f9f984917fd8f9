"""Prefix doubling removes exactly the same bytes as a brute-force substring search."""

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from wardlake.llm.prefix_doubling import find_repeated_positions
from wardlake.llm.suffix_dedup import remove_duplicate_substrings


def reference_span_removal(rows, min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
            seen.add(data[offset : offset + min_length])
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (doc_id, len(data), (b"\0" + removal_mask).count(b"\0\1"), deduped_bytes)
        )
    return results


def summarize_removal(deduped_df):
    return deduped_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")


def generate_overlapping_texts(
    rng: random.Random, count: int, alphabet: str, chunk_size: int
) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows that share substrings, with IDs in random order."""
    texts = ["".join(rng.choices(alphabet, k=6 * chunk_size))]
    for _ in range(count - 1):
        sources = [
            *rng.choices(texts, k=4),
            "".join(rng.choices(alphabet, k=chunk_size)),
        ]
        chunks = [
            text[rng.randrange(len(text)) :][: rng.randint(1, 3 * chunk_size)]
            for text in sources
        ]
        texts.append("".join(rng.choices(chunks, k=6)))
    return list(zip(rng.sample(range(-50, 10**12), count), texts, strict=True))


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_rank_is_position_of_first_occurrence(request, session):
    rows = generate_overlapping_texts(random.Random(1), 25, "ab", 30)
    chunks = [(doc_id, 0, text.encode()) for doc_id, text in rows]
    chunks_df = create_df(
        request.getfixturevalue(session), "doc_id long, start int, text binary", chunks
    )
    runs = find_repeated_positions(chunks_df, 19, 5).collect()
    ranks = {
        (r.doc_id, p): (r.rank_doc, p + r.shift)
        for r in runs
        for p in range(r.start, r.end)
    }
    first_seen, expected = {}, {}
    for doc_id, text in sorted(rows):
        for offset in range(len(text) - 18):
            if first_seen.setdefault(text[offset : offset + 19], (doc_id, offset)) != (
                doc_id,
                offset,
            ):
                expected[doc_id, offset] = first_seen[text[offset : offset + 19]]
    assert ranks == expected


def test_removal_matches_brute_force(spark):
    rng = random.Random(2)
    rows = generate_overlapping_texts(rng, 60, "abcdé ", 90)
    long_text = generate_text(rng, 60_000)
    boundary_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        "a" * 100,
        "a" * 200_000,
        "xyz" * 90,
        "short",
        "short",
        rows[0][1],
        long_text,
    ]
    texts += [
        long_text[65_000:140_000] + "!" + long_text[:99],
        f"<{boundary_text[:100]}>",
        f"({boundary_text[:100]})",
    ]
    rows += list(enumerate(texts, -100))
    deduped_df = remove_duplicate_substrings(
        add_conflicting_columns(documents(spark, rows + rows[:20]))
    )
    expected = reference_span_removal(rows, 100)
    assert_rows_equal(
        summarize_removal(deduped_df),
        expected + [row for row in expected if row[0] in dict(rows[:20])],
    )


def test_rows_that_cannot_be_ordered_by_doc_id_are_unchanged(spark):
    rows = [(1, "abcd"), (1, "abcd"), (None, "abcd"), (2, "xabc"), (2, "xabc")]
    rows += [(3, "bcd"), (3, "abc")]
    deduped_texts = sorted(
        row.kept
        for row in remove_duplicate_substrings(documents(spark, rows), 3).collect()
    )
    assert (
        deduped_texts[0] == b""
        and deduped_texts.count(b"abcd") == 3
        and deduped_texts.count(b"x") == 2
    )
    assert len({b"abc", b"bcd"} & set(deduped_texts)) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
