"""Check SimHash groups against a brute-force, all-pairs comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from wardlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprint,
    assign_simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B c",
        "a b c d e",
        "ÄB\x0bc\x1cd\xa0e f g h",
        "x y " * 40_000,
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "part_rows"), [(4, 4096), (4, 3), (1, 4096), (7, 5)]
)
def test_edges_connect_all_fingerprints_within_hamming_distance(
    spark, distance, part_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(20)]]
    for _ in range(300):
        bits = rng.sample(
            rng.choice([range(64), range(40, 64)]), rng.randint(1, distance + 2)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    nodes = sorted(set(map(signed, fingerprints)))
    nodes_df = create_df(spark, "node long", [(node,) for node in nodes])
    edges = find_near_duplicate_edges(nodes_df, distance, part_rows).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 600) for _ in range(5)]
    rows = [
        (index, f"{rng.choice(base_texts)} {generate_text(rng, index % 7)}")
        for index in range(40)
    ]
    rows += [(-1, None), (41, ""), (42, " \n"), (None, base_texts[0]), (None, "alone")]
    rows += [rows[3], (3, "z")]
    fingerprints = [signed(reference_fingerprint(text)) for _, text in rows]
    expected = []
    for group in reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    ):
        members = [
            (row[0], fp)
            for row, fp in zip(rows, fingerprints, strict=True)
            if fp in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert_rows_equal(
        assign_simhash_groups(add_conflicting_columns(documents(spark, rows))).drop(
            "text_hash"
        ),
        expected,
    )


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [
        (2, "a b c d e"),
        (1, "A b c  d e"),
        (1, "A b c  d e"),
        (3, "f"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, [*rows, (None, "f"), (None, "g")]))
    )
    expected = [(1, "A b c  d e"), (3, "f"), (4, None), (None, "g")]
    assert_rows_equal(
        deduped_df, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
