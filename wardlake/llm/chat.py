"""Format conversations as tokenized training examples with a loss mask.

Each text is encoded separately and template markers are inserted as reserved ids, so no token
spans a marker and no text can inject one. Control strings within a text are also escaped, which
keeps the formatted string unambiguous for tools that re-tokenize it.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    counts_to_offsets,
    map_columns,
    flatten_lists,
    to_list_array,
    map_rows,
)
from wardlake.llm.bpe import Tokenizer
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import SumBefore, scan_groups
from wardlake.scratch import materialize, snapshot

TARGET_PART_BYTES = 1 << 22
# Length of the text prefix used to break ties on turn and role when assigning parts.
TIEBREAK_CHARS = 32


def _default_role_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit turns. Unlisted roles are written between the `other` markers.

    The loss mask covers the texts of `learned_roles`, plus their closing marker if `learns_end`.
    """

    start: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_default_role_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_end: bool = False


class ChatFormat:
    """A chat template bound to a tokenizer. Control strings get ids after the vocabulary."""

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate | None = None):
        self.tokenizer = tokenizer
        self.template = template or ChatTemplate()
        markers = self.template.marks
        fallback_markers = self.template.other
        opening = [
            self.template.start,
            *[pair[0] for pair in markers.values()],
            *fallback_markers[:2],
        ]
        closing = dict.fromkeys(
            [*[pair[1] for pair in markers.values()], fallback_markers[2]]
        )
        self.controls = [*opening, *closing]
        if not tokenizer.is_lossless:
            raise ValueError(
                "Chat formatting needs a tokenizer that decodes to the same text"
            )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("Only closing marks may be shared")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        self.reserved_ids = {
            text: tokenizer.size + i for i, text in enumerate(self.controls)
        }
        reserved_pattern = "|".join(
            map(re.escape, [*self.controls, *tokenizer.special_ids])
        )
        self._needs_backslash = re.compile(rf"\\|(?={reserved_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the backslashes added by `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def _segments(self, turns: Sequence[dict]) -> Iterator[tuple[str, str, bool, bool]]:
        """Yield (marker, following text, marker loss flag, text loss flag) for each segment."""
        template = self.template
        yield template.start, "", False, False
        for turn in turns:
            role = turn["role"]
            in_loss = turn["role"] in template.learned_roles
            if role not in template.marks:
                yield template.other[0], self.escape(role), False, False
            opening, closing = template.marks.get(role, template.other[1:])
            yield opening, self.escape(turn["text"]), False, in_loss
            yield closing, "", in_loss and template.learns_end, False

    def assemble(self, conversations: pa.Array) -> list:
        """Build the token ids, loss mask and formatted string for each conversation."""
        segments = [list(self._segments(turns)) for turns in conversations.to_pylist()]
        markers, texts, *loss_flags = zip(*chain.from_iterable(segments), strict=True)
        text_ids, text_offsets = self.tokenizer.encode_plain(texts)
        ids = np.insert(
            text_ids,
            text_offsets[:-1],
            [self.reserved_ids[marker] for marker in markers],
        )

        # Prefix-sum the lengths to locate markers and texts, and the flag deltas to build the mask.
        lengths = np.column_stack([np.ones(len(markers), int), np.diff(text_offsets)])
        positions = counts_to_offsets(lengths.ravel())
        deltas = np.zeros(len(ids) + 1, np.int8)
        np.add.at(
            deltas,
            positions[:-1],
            np.diff(np.column_stack(loss_flags).ravel(), prepend=0),
        )
        mask = np.cumsum(deltas[:-1]) > 0

        offsets = positions[2 * counts_to_offsets(list(map(len, segments)))]
        formatted = [
            "".join(marker + text for marker, text, *_ in conv) for conv in segments
        ]
        return [to_list_array(ids, offsets), to_list_array(mask, offsets), formatted]

    def read(self, input_ids: pa.Array, loss_mask: pa.Array) -> list:
        """Decode token ids into turns and the text included in the loss."""
        (ids, offsets), (mask, _) = flatten_lists(input_ids), flatten_lists(loss_mask)
        is_text = ids < self.tokenizer.size
        marker_positions = np.flatnonzero(~is_text)

        def decode_spans(token_mask: np.ndarray, span_offsets: np.ndarray) -> list[str]:
            escaped = self.tokenizer.decode(
                ids[token_mask], counts_to_offsets(token_mask)[span_offsets]
            )
            return list(map(self.unescape, escaped))

        controls = [
            self.controls[index]
            for index in ids[marker_positions] - self.tokenizer.size
        ]
        texts = decode_spans(is_text, np.append(marker_positions, len(ids)))
        roles = {opening: role for role, (opening, _) in self.template.marks.items()}
        turns = [
            [
                {
                    "role": roles.get(controls[index], texts[index - 1]),
                    "text": texts[index],
                }
                for index in range(start, end)
                if controls[index] in roles or controls[index] == self.template.other[1]
            ]
            for start, end in pairwise(np.searchsorted(marker_positions, offsets))
        ]
        return [turns, decode_spans(is_text & mask, offsets)]


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add a `part` number that splits each conversation into parts of about `part_bytes`."""
    sort_cols = ["unnumbered", "turn", "role", "tie"]
    keyed_turns = turns.withColumn("tie", F.substring("text", 1, TIEBREAK_CHARS))
    sizes = keyed_turns.groupBy("conv_id", *sort_cols).agg(
        F.sum("bytes").alias("bytes")
    )
    offsets = scan_groups(
        sizes, ["conv_id"], sort_cols, before=SumBefore(F.col("bytes"))
    )
    parts = offsets.select(
        "conv_id", *sort_cols, F.floor(F.col("before") / part_bytes).alias("part")
    )
    return lookup(keyed_turns, materialize(parts), ["conv_id", *sort_cols])


def _assemble_examples(
    turns: DataFrame, chat_format: ChatFormat, whole: bool
) -> DataFrame:
    """Build one training example per (conv_id, part).

    `whole` is added last, as a literal, so filtering on it prunes the other branch of the union.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "text"))
    )
    grouped_df = turns.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns"), F.sum("bytes").alias("bytes")
    )
    output_ddl = "input_ids array<int>, loss_mask array<boolean>, formatted string"
    return map_columns(
        grouped_df, ["turns"], chat_format.assemble, output_ddl, F.col("bytes")
    ).select(
        "conv_id",
        "part",
        F.lit(whole).alias("whole"),
        "input_ids",
        "loss_mask",
        "formatted",
    )


def format_chats(
    turns: DataFrame, chat_format: ChatFormat, part_bytes: int = TARGET_PART_BYTES
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one training example per conversation.

    Rows are ordered by turn (nulls last), then role and text. Duplicates are kept as repeated
    turns. Null roles and texts are treated as empty, and rows with a null conv_id form one
    conversation. Conversations over `part_bytes` are split at turn boundaries and formatted across
    tasks, giving rows with increasing `part` numbers and `whole` false. Other columns are ignored.

    Output columns: conv_id, part, whole, input_ids, loss_mask, formatted.
    """
    normalized_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    ).withColumn("bytes", F.octet_length("role") + F.octet_length("text") + 1)
    sizes = normalized_df.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"))
    oversized = snapshot(sizes.filter(F.col("bytes") > part_bytes).select("conv_id"))
    unsplit_df = lookup(normalized_df, oversized.rows, ["conv_id"], "left_anti")
    examples = _assemble_examples(
        unsplit_df.withColumn("part", F.lit(0).cast("long")), chat_format, whole=True
    )
    if not oversized.count:
        return examples
    split_df = _assign_parts(
        lookup(normalized_df, oversized.rows, ["conv_id"], "left_semi"), part_bytes
    )
    return examples.union(_assemble_examples(split_df, chat_format, whole=False))


def decode_chats(examples: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Replace `input_ids` and `loss_mask` with the decoded `turns` and `loss_text`."""
    output_ddl = "turns array<struct<role: string, text: string>>, loss_text string"
    row_bytes = 4 * F.size("input_ids")
    return map_columns(
        examples, ["input_ids", "loss_mask"], chat_format.read, output_ddl, row_bytes
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    hashers = {name: hashlib.sha256() for name in ("transcript", "loss_text")}
    for part in parts:
        for name in counts:
            counts[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return (
        conv_id,
        *counts.values(),
        *[hasher.hexdigest() for hasher in hashers.values()],
    )


def _digest_sorted_parts(parts: Iterator[dict]) -> Iterator[tuple]:
    return starmap(_digest_conversation, groupby(parts, itemgetter("conv_id")))


def _build_transcripts(examples: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Return each example's turn and character counts, and the transcript and loss text to hash."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return decode_chats(
        examples.withColumn("formatted", F.length("formatted")), chat_format
    ).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.col("formatted").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        "loss_text",
    )


def compute_chat_digests(examples: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each conversation and compute counts and checksums to validate against its source.

    Unsplit conversations are hashed without a shuffle. The parts of a split conversation are
    streamed in order through one hasher, because partial SHA-256 digests cannot be combined.

    Output columns: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    unsplit_df = _build_transcripts(examples.filter("whole"), chat_format).drop("part")
    hashed_df = unsplit_df.withColumns(
        {name: F.sha2(name, 256) for name in ("transcript", "loss_text")}
    )
    parts = _build_transcripts(examples.filter("NOT whole"), chat_format)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return hashed_df.union(
        map_rows(sorted_parts, _digest_sorted_parts, hashed_df.schema)
    ).select(
        "conv_id",
        "n_turns",
        F.col("transcript").alias("turns_sha256"),
        "loss_chars",
        F.col("loss_text").alias("loss_sha256"),
        "formatted_chars",
    )
