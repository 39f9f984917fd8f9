"""Normalize text and split it into words according to the settings in a tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import groupby

import regex
import tokenizers

# The word-splitting pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Code points whose case, class and composition are the same in all Unicode versions in use.
STABLE_UNICODE_RANGES = {
    "Latin": (0x0000, 0x017F),
    "Greek": (0x0386, 0x03CE),
    "Cyrillic": (0x0400, 0x045F),
    "punctuation": (0x2000, 0x2046),
    "currencies": (0x20A0, 0x20AC),
    "CJK punctuation": (0x3000, 0x3029),
    "hiragana": (0x3041, 0x3094),
    "katakana": (0x30A1, 0x30FE),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
    "full width": (0xFF01, 0xFF5E),
}
UNSTABLE_CHAR_PATTERN = re.compile(
    "[^"
    + "".join(f"{start:c}-{end:c}" for start, end in STABLE_UNICODE_RANGES.values())
    + "]"
)
CLASS_OR_ESCAPE = re.compile(
    r"(?P<members>\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdDwW])|\\."
)


def _steps(config: dict | None, sequence_key: str) -> list[dict]:
    return [] if config is None else config.get(sequence_key, [config])


def _get_pattern(config: dict) -> str:
    return config["Regex"] if "Regex" in config else regex.escape(config["String"])


def _compile_for_stable_chars(pattern: str) -> re.Pattern:
    """Expand character classes into explicit ranges and compile with the faster `re` module.

    Stable characters and their normalized forms are all in the Basic Multilingual Plane.
    """
    bmp_chars = "".join(map(chr, range(0x10000)))

    def expand_char_class(atom: re.Match) -> str:
        if not atom["members"]:
            return atom[0]
        indexed_codes = enumerate(map(ord, regex.findall(atom[0], bmp_chars)))
        runs = [
            [code for _, code in run]
            for _, run in groupby(indexed_codes, lambda pair: pair[1] - pair[0])
        ]
        ranges = "".join(rf"\u{run[0]:04x}-\u{run[-1]:04x}" for run in runs)
        return f"[{ranges}]" if runs else r"[^\s\S]"

    return re.compile(CLASS_OR_ESCAPE.sub(expand_char_class, pattern))


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": pattern, "content": content}:
            compiled_pattern = _compile_for_stable_chars(_get_pattern(pattern))
            return partial(compiled_pattern.sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _build_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(_get_pattern(pattern)).groups:
            return _get_pattern(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


class WordSplitter:
    """Split text exactly as the tokenizers library does, several times faster for common scripts.

    Python and tokenizers ship different Unicode tables, so texts containing a character on which
    they may disagree fall back to the library.
    """

    def __init__(self, settings: dict):
        self._normalizers = list(
            map(_build_normalizer, _steps(settings["normalizer"], "normalizers"))
        )
        pre_tokenizers = _steps(settings["pre_tokenizer"], "pretokenizers")
        self._word = _compile_for_stable_chars(_build_word_pattern(pre_tokenizers))
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(settings | empty_model)
        )

    def __call__(self, text: str) -> list[str]:
        if UNSTABLE_CHAR_PATTERN.search(text):
            if self._library.normalizer is not None:
                text = self._library.normalizer.normalize_str(text)
            words = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in words]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)
