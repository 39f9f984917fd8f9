"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from wardlake.llm import bpe
from wardlake.llm.merge_tree import GAP, MergeRules, merge_words
from wardlake.llm.splitting import UNSTABLE_CHAR_PATTERN

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's  we'LL 12,5%\r\n",
    "<|endoftext|>",
    "a<|endoftext|><|startoftext|> b<|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul é ß \x1c\x85\xa0\x00 日本語 👩‍🔬 </w>",
    "a" * 5000,
    "theinanre" * 3000,
]


def get_tokenizer_path(file_name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request):
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(request.param)))
    return bpe.Tokenizer.from_file(request.param), reference


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    ids, offsets = tokenizer.encode(texts)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert tokenizer.decode(ids, offsets) == [
        reference.decode(row, False) for row in expected
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 8, 63, 64, 300])
def test_merge_tree_selects_leftmost_lowest_rank_pair(length):
    rng = random.Random(length)
    rules = {
        (rng.randrange(merged_id), rng.randrange(merged_id)): merged_id
        for merged_id in range(2, 30)
    }
    pairs = rng.sample(list(rules), len(rules))
    word = [rng.randrange(2) for _ in range(length)]
    merges = MergeRules([(*pair, rules[pair]) for pair in pairs])
    merged = merge_words(np.array(word), np.array([0, length]), merges)
    while candidates := [
        (pairs.index(p), pos) for pos, p in enumerate(pairwise(word)) if p in rules
    ]:
        rank, pos = min(candidates)
        word[pos : pos + 2] = [rules[pairs[rank]]]
    assert merged[merged != GAP].tolist() == word


def test_edge_case_texts_match_reference(both):
    assert_tokenizers_match(both, EDGE_CASE_TEXTS)


def test_all_characters_split_without_fallback_match_reference(both):
    stable_chars = [
        char
        for char in map(chr, range(0x10000))
        if not UNSTABLE_CHAR_PATTERN.match(char)
    ]
    assert_tokenizers_match(
        both,
        ["".join(f"a{c}{c}1{c}. {c} " for c in stable_chars), "".join(stable_chars)],
    )


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_arbitrary_texts_match_reference(both, texts):
    assert_tokenizers_match(both, texts)


def test_invalid_utf8_decoding_matches_reference(both):
    tokenizer, reference = both
    ids = np.random.default_rng(1).integers(0, 400, 2000)
    assert tokenizer.decode(ids, np.array([0, len(ids)])) == [
        reference.decode(ids.tolist(), False)
    ]


def test_round_trip_preserves_rows_and_columns(spark):
    tokenizer = bpe.Tokenizer.from_file("byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (9, generate_text(random.Random(1), 900_000)),
    ]
    docs = add_conflicting_columns(documents(spark, [*rows, (10, None)])).withColumn(
        "Token_Ids", F.lit(1)
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "text"]
    assert_rows_equal(decoded_df.select("doc_id", "text"), [*rows, (10, "")])


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    )
    decoded_df = bpe.decode(token_ids_df, bpe.Tokenizer.from_file("byte_bpe_50k.json"))
    assert_rows_equal(decoded_df, [("",), ("",), ("ab",)])
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_empty_input_returns_no_rows(spark, both):
    assert bpe.encode(documents(spark, []), both[0]).count() == 0


def test_rejects_unsupported_settings_that_affect_token_ids():
    config = json.loads(get_tokenizer_path(TOKENIZER_FILES[0]).read_text("utf-8"))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(config | {"model": config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="pre-tokenizer"):
        bpe.Tokenizer(config | {"pre_tokenizer": {"type": "Whitespace"}})
