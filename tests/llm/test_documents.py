"""Tests that document exclusion uses a broadcast join for small key sets, otherwise a shuffle."""

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import get_physical_plan
from tests.llm.corpus import documents
from wardlake.llm.documents import select_keyed_texts, exclude_documents


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_threshold_changes_join_strategy_but_not_result(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr("wardlake.llm.documents.MAX_BROADCAST_BYTES", limit)
    docs = documents(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    filtered_df = exclude_documents(docs, select_keyed_texts(docs).filter("text = 'a'"))
    assert join in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(1, "b"), (None, None)])
