"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Documents that share a rare line form candidate pairs, while documents with a frequent line are
paired with the first document containing it. Each pair is aligned with patience diff, and the
common blocks are removed from the later document. Until that step, only line hashes are shuffled.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import quoted
from wardlake.llm.batches import to_byte_strings, map_columns
from wardlake.llm.documents import (
    DOCUMENT_KEY,
    build_exact_duplicate_index,
    join_detail_column,
)
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, snapshot

# By default, every non-blank common block counts as a duplicate.
MIN_BLOCK_CHARS = 1
RARE_LINE_MAX_DOCUMENTS = 8
# Target number of pairs per salt bucket when many pairs have the same earlier document.
SHARE_PAIRS = 10_000
PADDING_CHARS = " \t\r"

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find a longest subsequence of matches increasing on both sides, using patience sorting."""
    pile_tops, chains = [], [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def _index_unique_lines(lines: Sequence, places: range) -> dict:
    counts = Counter(lines[pos] for pos in places)
    return {lines[pos]: pos for pos in places if counts[lines[pos]] == 1}


def find_patience_matches(ours: Sequence, theirs: Sequence) -> list[Match]:
    """Return the sorted pairs of line numbers aligned by patience diff.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of the lines unique on each side gives the anchors. Gaps between anchors are aligned likewise.
    """
    matches = []
    gaps = [(range(len(ours)), range(len(theirs)))]
    while gaps:
        our_range, their_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(None, -1))):
            while (
                our_range
                and their_range
                and ours[our_range[end]] == theirs[their_range[end]]
            ):
                matches.append((our_range[end], their_range[end]))
                our_range = our_range[rest]
                their_range = their_range[rest]
        our_index, their_index = _index_unique_lines(
            ours, our_range
        ), _index_unique_lines(theirs, their_range)
        if anchors := _longest_increasing_subsequence(
            [
                (our_index[line], their_index[line])
                for line in our_index
                if line in their_index
            ]
        ):
            matches += anchors
            bounds = [
                (our_range.start - 1, their_range.start - 1),
                *anchors,
                (our_range.stop, their_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)


def _find_aligned_lines(
    ours: Sequence, widths: Sequence[int], theirs: Sequence, min_chars: int
) -> set:
    """Return the line numbers of `ours` in aligned blocks of at least `min_chars` characters.

    A block is a run of matches that is contiguous in both documents.
    """
    matches = enumerate(find_patience_matches(ours, theirs))
    diagonals = groupby(
        matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    blocks = ([match[0] for _, match in block] for _, block in diagonals)
    return {
        pos
        for block in blocks
        if sum(widths[i] for i in block) >= min_chars
        for pos in block
    }


def _hash_block_starts(
    lines: Sequence, widths: Sequence[int], min_chars: int
) -> dict[int, int]:
    """Hash the shortest block of at least `min_chars` characters starting at each non-blank line.

    The result is keyed by starting line number.
    """
    char_offsets = [0, *accumulate(widths)]
    return {
        pos: hash(
            tuple(lines[pos : bisect_left(char_offsets, char_offsets[pos] + min_chars)])
        )
        for pos, width in enumerate(widths)
        if width and char_offsets[pos] + min_chars <= char_offsets[-1]
    }


def _extend_match(ours: Sequence, theirs: Sequence, match: Match) -> range:
    """Return the line numbers of `ours` in the longest common block containing `match`."""
    start = match[0]
    end = match[0]
    shift = match[1] - match[0]
    while (
        min(start, start + shift) > 0 and ours[start - 1] == theirs[start + shift - 1]
    ):
        start -= 1
    while (
        end < min(len(ours), len(theirs) - shift) and ours[end] == theirs[end + shift]
    ):
        end += 1
    return range(start, end)


def find_common_lines(
    ours: Sequence, widths: Sequence[int], theirs: Sequence, min_chars: int
) -> list:
    """Return the line numbers of `ours` in common blocks of at least `min_chars` characters.

    An alignment preserves line order and uses each line once, so it misses moved or repeated
    blocks. A second pass searches for those among the unmatched lines.
    """
    common = _find_aligned_lines(ours, widths, theirs, min_chars)
    unmatched = {
        line for pos, line in enumerate(ours) if widths[pos] and pos not in common
    }
    if not unmatched.isdisjoint(theirs):
        width_by_line = dict(zip(ours, widths, strict=True))
        their_widths = [width_by_line.get(line, 0) for line in theirs]
        start_by_hash = {
            block_hash: pos
            for pos, block_hash in _hash_block_starts(
                theirs, their_widths, min_chars
            ).items()
        }
        for pos, block_hash in _hash_block_starts(ours, widths, min_chars).items():
            if pos not in common and block_hash in start_by_hash:
                common.update(
                    _extend_match(ours, theirs, (pos, start_by_hash[block_hash]))
                )
    return sorted(common)


def _align_pairs(min_chars: int, *columns: pa.Array) -> list[list]:
    pairs = zip(*[column.to_pylist() for column in columns], strict=True)
    return [[find_common_lines(*pair, min_chars) for pair in pairs]]


def _list_distinct_lines(
    min_chars: int, all_lines: pa.Array, all_widths: pa.Array
) -> list[list]:
    """List each text's distinct non-blank lines with the hashes of the blocks starting at them."""
    distinct_lines = []
    for lines, widths in zip(
        all_lines.to_pylist(), all_widths.to_pylist(), strict=True
    ):
        blocks_by_line = {
            line: [] for line, width in zip(lines, widths, strict=True) if width
        }
        for pos, block_hash in _hash_block_starts(lines, widths, min_chars).items():
            blocks_by_line[lines[pos]].append(block_hash)
        distinct_lines.append(list(blocks_by_line.items()))
    return [distinct_lines]


def _find_shared_lines(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and `line` for lines that occur in multiple documents.

    `blocks` has the hashes of the blocks starting at the line; `holders` is its document frequency.
    """
    distinct_lines = F.array_distinct(
        F.filter("lines", lambda _, pos: F.get("widths", pos) > 0)
    )
    doc_frequencies = (
        hashed_docs.select(F.explode(distinct_lines).alias("line"))
        .groupBy("line")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    line_blocks = map_columns(
        hashed_docs.select("doc_id", "lines", "widths"),
        ["lines", "widths"],
        partial(_list_distinct_lines, min_chars),
        "listed array<struct<line: long, blocks: array<long>>>",
        size=64 * F.size("lines"),
    )
    return lookup(
        line_blocks.select("doc_id", F.inline("listed")),
        doc_frequencies,
        ["line"],
        "inner",
    )


def _generate_candidate_pairs(
    shared_lines: DataFrame, rare_line_max_docs: int
) -> DataFrame:
    """Generate the (`doc_id`, `earlier`) pairs to align.

    A rare line pairs a document with every earlier document containing it. A frequent line pairs it
    only with the first document containing the same block.
    """
    is_rare = F.col("holders") <= rare_line_max_docs
    rare_line_pairs = (
        shared_lines.filter(is_rare)
        .groupBy("line")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
        .select("ids", F.posexplode("ids").alias("before", "doc_id"))
        .select(
            "doc_id", F.explode(F.slice("ids", 1, F.col("before"))).alias("earlier")
        )
    )
    blocks = shared_lines.filter(~is_rare).select(
        "doc_id", F.explode("blocks").alias("block")
    )
    first_docs = blocks.groupBy("block").agg(F.min("doc_id").alias("earlier"))
    frequent_line_pairs = lookup(blocks, first_docs, ["block"]).filter(
        F.col("earlier") < F.col("doc_id")
    )
    return rare_line_pairs.union(frequent_line_pairs.drop("block")).distinct()


def _join_pair_outlines(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Join each pair to both documents' line hashes, salting skewed `earlier` keys.

    `lines` and `widths` come from the later document, and `theirs` from the earlier one.
    """
    salt_counts = pairs.groupBy("earlier").agg(
        F.ceil(F.count("*") / SHARE_PAIRS).alias("shares")
    )
    skewed_keys = materialize(salt_counts.filter(F.col("shares") > 1))
    num_salts = F.coalesce("shares", F.lit(1))
    earlier_docs = (
        hashed_docs.select(
            F.col("doc_id").alias("earlier"), F.col("lines").alias("theirs")
        )
        .join(skewed_keys, "earlier", "left")
        .select(
            "earlier",
            "theirs",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share"),
        )
    )
    return (
        pairs.join(skewed_keys, "earlier", "left")
        .withColumn("share", F.pmod(F.xxhash64("doc_id"), num_salts))
        .join(hashed_docs, "doc_id")
        .join(earlier_docs, ["earlier", "share"])
        .select(*DOCUMENT_KEY, "lines", "widths", "theirs")
    )


def find_duplicate_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_line_max_docs: int = RARE_LINE_MAX_DOCUMENTS,
) -> DataFrame:
    """Return the line numbers of blocks that also appear in a document with a smaller doc_id.

    Lines are split on LF and trimmed before comparison. A line is rare if it occurs in at most
    `rare_line_max_docs` distinct texts, each of which is then paired with all the earlier ones. A
    more frequent line pairs a text with the first one in which it starts the same block, and an
    exact duplicate is paired with its original, so a group of any size costs one alignment per
    member.

    By default, every non-blank line found in an earlier text is reported, and blank lines only as
    part of a common block. Raising `min_block_chars` preserves blocks below that length. For any
    longer duplicate block, even a moved or repeated one, fewer than that many characters remain.

    Columns: doc_id, text_hash, deleted. Documents without duplicate lines are omitted.
    """
    if min_block_chars < 1:
        raise ValueError("A block needs at least one character")
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(PADDING_CHARS))
    )
    hashed_docs = build_exact_duplicate_index(
        docs,
        lines=F.transform(lines, lambda line: F.xxhash64(line)),
        widths=F.transform(lines, F.length),
    ).rows
    is_original = F.col("doc_id") == F.col("original")
    shared_lines = snapshot(
        _find_shared_lines(hashed_docs.filter(is_original), min_block_chars)
    )
    exact_duplicates = hashed_docs.filter(~is_original).select("doc_id", "original")
    pairs = shared_lines.advance(
        _generate_candidate_pairs(shared_lines.rows, rare_line_max_docs).union(
            exact_duplicates
        )
    )
    aligned = map_columns(
        _join_pair_outlines(pairs.rows, hashed_docs),
        ["lines", "widths", "theirs"],
        partial(_align_pairs, min_block_chars),
        "deleted array<int>",
        size=8 * (F.size("lines") + F.size("theirs")),
    )
    deleted_by_doc = aligned.withColumn("deleted", F.explode("deleted")).groupBy(
        *DOCUMENT_KEY
    )
    return deleted_by_doc.agg(F.sort_array(F.collect_set("deleted")).alias("deleted"))


def _delete_lines(texts: pa.Array, deleted: pa.Array) -> list[pa.Array]:
    output_texts = to_byte_strings(texts)
    for row, line_numbers in enumerate(deleted.to_pylist()):
        if to_delete := set(line_numbers or ()):
            lines = enumerate(output_texts[row].split(b"\n"))
            output_texts[row] = b"\n".join(
                line for pos, line in lines if pos not in to_delete
            )
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return [pa.array(output_texts, pa.binary(), mask=null_mask).view(pa.string())]


def remove_duplicate_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_line_max_docs: int = RARE_LINE_MAX_DOCUMENTS,
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines`, leaving other columns unchanged.

    `count_as` names an extra column for the number of deleted lines. With `drop_emptied`, documents
    that lose all their lines are dropped. Null and empty texts are retained. Rows with the same id
    and text are treated as one document and get the same result. A row with a null id, or with an
    additional text under the same id, is excluded from the document order: it is left unchanged
    and causes no deletions in other documents.
    """
    duplicates = find_duplicate_lines(docs, min_block_chars, rare_line_max_docs)
    annotated, deleted_col = join_detail_column(docs, duplicates, "deleted")
    num_deleted = F.size(F.coalesce(deleted_col, F.array())).cast("long")
    if drop_emptied:
        line_breaks = F.when(num_deleted > 0, F.regexp_count("text", F.lit("\n")))
        annotated = annotated.filter(num_deleted <= F.zeroifnull(line_breaks))
    if count_as:
        annotated = annotated.withColumn(count_as, num_deleted)
    output_cols = [quoted(name) for name in annotated.columns if name != deleted_col]
    return map_columns(
        annotated, ["text", deleted_col], _delete_lines, "text string"
    ).select(*output_cols)
