"""Byte-pair encoding and decoding with the vocabulary of a pretrained tokenizer file."""

import json
import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    counts_to_offsets,
    to_byte_strings,
    map_columns,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    concat_ranges,
)
from wardlake.llm.merge_tree import GAP, MergeRules, merge_words
from wardlake.llm.splitting import WordSplitter


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, others to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in config["added_tokens"])
    ]
    unsupported += [model["type"]] if model["type"] != "BPE" else []
    unsupported += (
        [decoder["type"]] if decoder and decoder["type"] != "ByteLevel" else []
    )
    if unsupported:
        raise ValueError(f"Unsupported tokenizer settings: {', '.join(unsupported)}")


class Tokenizer:
    """A byte-level BPE tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._split = WordSplitter(config)
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = str.maketrans(dict(zip(alphabet, range(256), strict=True)))
        id_to_token = {
            id_: (
                token.translate(char_to_byte).encode("latin-1")
                if config["decoder"]
                else token
            )
            for token, id_ in vocab.items()
        } | {id_: token for token, id_ in self.special_ids.items()}
        self.size = max(id_to_token) + 1
        self._spellings = pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        self._separator = b"" if config["decoder"] else b" "
        preserves_input = (
            not config["normalizer"] and config["pre_tokenizer"]["type"] == "ByteLevel"
        )
        self.is_lossless = bool(
            preserves_input and config["decoder"] and not word_suffix
        )

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Tokenizer":
        """Load a Hugging Face `tokenizers` JSON file by path or by its name in `directory`.

        `directory` defaults to the TOKENIZER_DIR environment variable.
        """
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(json.loads(path.read_text("utf-8")))

    def _words(self, texts: Sequence[str]) -> pa.ListArray:
        """Pre-tokenize texts, passing each to Arrow as one value delimited by 0xFF (never in UTF-8)."""
        joined = ["\udcff".join(self._split(text)) for text in texts]
        encoded = [text.encode(errors="surrogateescape") or None for text in joined]
        return pc.split_pattern(pa.array(encoded, pa.binary()), b"\xff")

    def encode_plain(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, treating special tokens as ordinary text."""
        words = self._words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        merged = merge_words(symbols, offsets, self._merges)

        offsets = counts_to_offsets(merged != GAP)[offsets]
        word_indices = dict_encoded.indices.to_numpy()
        counts = np.diff(offsets)[word_indices]
        ids = merged[merged != GAP].astype(np.int32)[
            concat_ranges(offsets[word_indices], counts)
        ]
        return ids, counts_to_offsets(counts)[words.offsets.to_numpy()]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `encode_plain`, but map special token strings to their ids."""
        split_texts = [self._special.split(text) for text in texts]
        ids, offsets = self.encode_plain(
            list(chain.from_iterable(parts[::2] for parts in split_texts))
        )
        special_ids = [
            self.special_ids[token] for parts in split_texts for token in parts[1::2]
        ]
        part_offsets = counts_to_offsets([len(parts) // 2 + 1 for parts in split_texts])
        special_offsets = part_offsets - np.arange(len(part_offsets))
        return (
            np.insert(ids, np.delete(offsets, part_offsets), special_ids),
            offsets[part_offsets] + special_offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence delimited by `offsets`, skipping out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < self.size)
        tokens = self._spellings.take(ids[in_vocab].astype(np.int64))
        in_vocab[in_vocab] = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens_by_text = to_list_array(
            tokens.drop_null(), counts_to_offsets(in_vocab)[offsets]
        )
        return to_strings(pc.binary_join(tokens_by_text, self._separator))


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `text` with `token_ids` in each row, without a shuffle.

    Null and empty texts produce no tokens, and there is no limit on text or word length. Other
    columns pass through unchanged, except that an existing `token_ids` column is overwritten.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*tokenizer.encode(to_strings(texts)))]

    return map_columns(docs, ["text"], encode_batch, "token_ids array<int>")


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `token_ids` with the decoded `text` in each row, including special tokens.

    A null list decodes to an empty string; null and unknown ids are skipped. Other columns pass
    through unchanged, except that an existing `text` column is overwritten.
    """

    def decode_batch(ids: pa.Array) -> list[list[str]]:
        return [tokenizer.decode(*flatten_lists(ids))]

    return map_columns(
        encoded_df, ["token_ids"], decode_batch, "text string", 4 * F.size("token_ids")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `text` with `token_ids` and their `decoded` text, to check for lossy tokenization.

    Runs `encode` followed by `decode` in one Python worker per task instead of two.
    """

    def round_trip_batch(texts: pa.Array) -> list:
        encoded = tokenizer.encode(to_strings(texts))
        return [to_list_array(*encoded), tokenizer.decode(*encoded)]

    return map_columns(
        docs, ["text"], round_trip_batch, "token_ids array<int>, decoded string"
    )
