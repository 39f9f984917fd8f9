"""Compare queries on full sample tables with SQL, brute force and the tokenizers library."""

import os
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.comparison import assert_rows_equal
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    reference_components,
    reference_fingerprint,
)
from tests.llm.test_suffix_dedup import reference_span_removal
from wardlake.llm import definitions, queries


@pytest.fixture(scope="module")
def texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.contaminated_documents, definitions.CONTAMINATED_DOCUMENTS_SQL),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=["contaminated_documents", "archived_pages"],
)
def test_query_matches_sql_definition(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_near_duplicate_documents(spark, small_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = []
    for group in reference_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 4)
    ):
        members = [doc_id for doc_id in fingerprints if fingerprints[doc_id] in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert_rows_equal(queries.near_duplicate_documents(spark, small_dir), expected)


def test_tokenized_documents(spark, small_dir, texts):
    path = Path(os.environ["TOKENIZER_DIR"], queries.CORPUS_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[sha256(output.encode()).hexdigest() for output in outputs],
            )
        )
    assert_rows_equal(queries.tokenized_documents(spark, small_dir), expected)


def test_documents_without_duplicate_substrings(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            span_count,
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, span_count, deduped_bytes in reference_span_removal(
            texts.items(), 100
        )
    ]
    assert_rows_equal(
        queries.documents_without_duplicate_substrings(spark, small_dir), expected
    )
