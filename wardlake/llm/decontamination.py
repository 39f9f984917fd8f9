"""Detect benchmark passages in training documents by winnowing, using only Spark built-ins.

Of every w consecutive word k-grams, only the one with the smallest hash is kept as a fingerprint.
Two texts that share w + k - 1 consecutive words select the same k-gram (Schleimer et al.,
"Winnowing", 2003), so joining on fingerprints never misses a shared window. Each match is then
expanded to its surrounding windows, which are compared exactly.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.planning import prevent_inlining
from wardlake.llm.documents import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from wardlake.operators.joins import lookup
from wardlake.scratch import materialize, snapshot

# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
GRAM_WORDS = 5
# Above this many benchmark windows, fingerprints use a shuffle join instead of a broadcast.
MAX_BROADCAST_WINDOWS = 5_000_000
POSITION_MASK = (1 << 31) - 1


def words_of(text: Column) -> Column:
    """Lowercase ASCII letters and split the text into words; null yields an empty array."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(
        F.split(F.coalesce(lowercased, F.lit("")), WORD_SEPARATOR_PATTERN), ""
    )


def _pack_hash_and_position(gram_hash: Column, position: Column) -> Column:
    """Pack a k-gram's position into the low bits of its hash, so ties resolve to the leftmost."""
    return gram_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(position)


def _unpack_hash_and_position(packed: Column) -> dict[str, Column]:
    position = packed.bitwiseAND(POSITION_MASK).cast("int")
    return {"fingerprint": packed.bitwiseAND(~POSITION_MASK), "at": position}


def _least_of_columns(names: list[str]) -> Column:
    return F.least(*names) if len(names) > 1 else F.col(names[0])


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each benchmark `window`, its `fingerprint` and that k-gram's word offset (`lead`)."""
    words, length, gram_size, start = map(
        F.col, ("words", "length", "gram_words", "start")
    )

    def hash_gram(position: Column) -> Column:
        word_hashes = F.transform(
            F.slice(words, position + 1, gram_size), lambda word: F.xxhash64(word)
        )
        return _pack_hash_and_position(F.xxhash64(word_hashes), position)

    min_hash = F.array_min(
        F.transform(F.sequence(F.lit(0), length - gram_size), hash_gram)
    )
    return (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("length", F.least(F.size(words), F.lit(window_words)))
        .withColumn("gram_words", F.least(length, F.lit(gram_words)))
        .withColumn(
            "start", F.explode_outer(F.sequence(F.lit(0), F.size(words) - length))
        )
        .withColumn("words", prevent_inlining(F.slice(words, start + 1, length)))
        .withColumn("pick", min_hash)
        .withColumns(_unpack_hash_and_position(F.col("pick")))
        .select(
            F.col("item_id").cast("string").alias("item_id"),
            F.array_join(words, " ").alias("window"),
            "fingerprint",
            F.col("at").alias("lead"),
            length,
            gram_size,
        )
    )


def winnow(docs: DataFrame, schemes: Mapping[int, int]) -> DataFrame:
    """Return one row per fingerprint of `words`, or a single row for a document with none.

    `schemes` maps each k-gram length to the number of k-grams per window. Each window becomes a
    row with its hashes in scalar columns. This hashes each word several times, but in a single
    codegen loop, which is far cheaper than higher-order array functions, which Spark interprets.

    Added columns: nth (0 in a document's first row), gram_words, fingerprint, at.
    """
    words, start = F.col("words"), F.col("start")
    max_span = max(gram_size + gram_count for gram_size, gram_count in schemes.items())
    # Column 0 is the word before the window, needed to compute the previous window's fingerprint.
    word_hashes = {
        f"word_{n}": F.xxhash64(F.get(words, start + (n - 1))) for n in range(max_span)
    }
    gram_hashes, min_hashes = {}, []
    for gram_size, gram_count in schemes.items():
        names = [f"gram_{gram_size}_{n}" for n in range(gram_count + 1)]
        for n, name in enumerate(names):
            gram_hashes[name] = _pack_hash_and_position(
                F.xxhash64(*list(word_hashes)[n : n + gram_size]), start + (n - 1)
            )
        is_new = (start == 0) | (
            _least_of_columns(names[1:]) != _least_of_columns(names[:-1])
        )
        in_bounds = start <= F.size(words) - (gram_size + gram_count - 1)
        min_hashes.append(F.when(in_bounds & is_new, _least_of_columns(names[1:])))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))
    gram_words = F.get(F.lit(list(schemes)), F.col("scheme")).alias("gram_words")
    return (
        docs.withColumn("start", F.explode_outer(starts))
        .withColumns(word_hashes)
        .withColumns(gram_hashes)
        .select(
            *docs.columns,
            start,
            F.posexplode_outer(F.array(*min_hashes)).alias("scheme", "pick"),
        )
        .select(
            *docs.columns, (start + F.col("scheme")).alias("nth"), gram_words, "pick"
        )
        .filter(F.isnotnull("pick") | (F.col("nth") == 0))
        .withColumns(_unpack_hash_and_position(F.col("pick")))
    )


def _find_candidate_windows(
    fingerprints: DataFrame, index: DataFrame, window_words: int
) -> DataFrame:
    """Expand fingerprints that match the benchmark index into candidate windows.

    Also keeps one row per document, flagged `opens`, so the texts are scanned only once.
    """
    words, position, context_start, start = map(
        F.col, ("words", "at", "origin", "start")
    )
    context_df = fingerprints.withColumn(
        "origin", F.greatest(position + F.col("gram_words") - window_words, F.lit(0))
    ).select(
        *DOCUMENT_KEY,
        *["nth", "at", "origin", "fingerprint"],
        F.size(words).cast("long").alias("n_words"),
        F.slice(
            words, context_start + 1, position - context_start + window_words
        ).alias("context"),
    )
    window = F.slice("context", start - context_start + 1, F.col("shape.length"))
    return (
        context_df.join(index, "fingerprint", "left")
        .filter(F.isnotnull("shapes") | (F.col("nth") == 0))
        .select("*", F.posexplode_outer("shapes").alias("nth_shape", "shape"))
        .withColumn("start", position - F.col("shape.lead"))
        .select(
            *DOCUMENT_KEY,
            *["n_words", "start", "shape.length"],
            (F.col("nth") + F.zeroifnull("nth_shape") == 0).alias("opens"),
            F.when(start >= context_start, F.array_join(window, " ")).alias("window"),
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous `[start, end)` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (item_id, text).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    `gram_words` affects only performance. Null texts have no words. Each row is evaluated on its
    own text, even if its id is null or duplicated. Item ids are deduplicated; items with a null
    id count toward matched words but are not listed. Other columns are ignored.

    Output columns: doc_id, text_hash, n_words, n_hit, spans (of word positions), item_ids (as
    sorted strings).
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word")
    windows = snapshot(_build_benchmark_windows(benchmark, window_words, gram_words))
    min_lengths = windows.rows.groupBy("gram_words").agg(F.min("length")).collect()
    schemes = {size: length - size + 1 for size, length in min_lengths} or {
        gram_words: window_words
    }
    window_shapes = F.collect_set(F.struct("lead", "length")).alias("shapes")
    index = windows.rows.groupBy("fingerprint").agg(window_shapes)
    if windows.count <= MAX_BROADCAST_WINDOWS:
        index = F.broadcast(index)

    tokenized_docs = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, words_of(F.col("text")).alias("words")
    )
    candidates = materialize(
        _find_candidate_windows(winnow(tokenized_docs, schemes), index, window_words)
    )
    matched_ranges = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    distinct_windows = windows.rows.select("window", "length", "item_id").distinct()
    hits = (
        candidates.join(distinct_windows, ["window", "length"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(matched_ranges))).alias(
                "positions"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    positions = F.coalesce("positions", F.array())
    return lookup(candidates.filter("opens"), hits, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        _positions_to_spans(positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_overlap(docs, benchmark, window_words).filter("n_hit > 0")
    )
