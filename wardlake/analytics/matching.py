"""Detect duplicate patient registrations by fuzzy matching on name, birth date and town.

Records that share a blocking key (`signature`) are candidates. Each is compared with a few fixed
representatives of its block, so the number of pairs grows linearly with block size. Pairs are
scored following Fellegi and Sunter (1969): the probability of the observed differences in a true
match is weighed against the expected number of chance matches in a register of this size.
Agreement on a common name in a large town is therefore weak evidence, and weaker as the register
grows. The score only decides automatic acceptance; all other pairs are listed for manual review.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.analytics.identity import assign_person_ids
from wardlake.functions.labels import first_match
from wardlake.functions.parsing import read_date
from wardlake.functions.text import empty_to_null
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup, lookup_non_null_keys, union_by_name
from wardlake.parallel import run_concurrently
from wardlake.scratch import Snapshot, snapshot_and_clean_up, materialize, snapshot
from wardlake.session import limit_rows_per_task
from wardlake.sources.datasets import read_dataset

# Accented Latin letters and the ASCII equivalents that may replace them during data entry.
ACCENTED_CHARS = "àáâãäåçčďèéêëěìíîïłñňòóôõöøřšťùúûüůýž"
UNACCENTED_CHARS = "aaaaaaccdeeeeeiiiilnnoooooorstuuuuuyz"
# Types of match evidence between two registrations, strongest first.
EVIDENCE_TYPES = ["similar_name", "initial", "similar_birth_date", "name_and_town"]

# Prior probability that an id is a duplicate, and the m-probability of each comparison outcome.
DUPLICATE_PRIOR = 0.1
NAME_VARIANT_PROBABILITIES = {
    "same": 0.6,
    "shortened": 0.25,
    "initial": 0.14,
    "replaced": 0.01,
}
SAME_BIRTH = 0.92
SIMILAR_BIRTH = 0.04
MISSING_BIRTH = 0.04
SAME_TOWN_PROBABILITY = 0.8
# Approximate number of possible birth dates, and of similar dates per date, for chance agreement.
BIRTH_DATES, SIMILAR_DATES = 25_000, 35
# Added to the frequency denominator so that names do not appear common in a very small register.
SMOOTHING_ID_COUNT = 1000
# Minimum score for accepting a candidate pair without manual review.
MATCH_THRESHOLD = 0.98


def _normalize_text(text: Column) -> Column:
    unaccented = F.translate(F.lower(text), ACCENTED_CHARS, UNACCENTED_CHARS)
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}]+", " "))


def _parse_birth_date(text: Column) -> Column:
    """Parse a year-first or year-last date separated by dashes, dots or slashes."""
    normalized = F.translate(F.trim(text), "./", "--")
    year_first = F.regexp_replace(normalized, r"\A(\d\d)-(\d\d)-(\d{4})\z", "$3-$2-$1")
    day_month_swapped = F.regexp_replace(year_first, r"-(\d\d)-(\d\d)\z", "-$2-$1")
    return F.coalesce(read_date(year_first), read_date(day_month_swapped))


def _extract_first_and_last_words(name: Column) -> tuple[Column, Column]:
    return F.substring_index(name, " ", 1), F.substring_index(name, " ", -1)


def _extract_demographics(register: DataFrame) -> DataFrame:
    """Return each id's distinct combinations of given name, family name, birth date and town."""
    name = _normalize_text(F.regexp_replace("full_name", r"\A([^,]*+),(.*)\z", "$2 $1"))
    given, family = _extract_first_and_last_words(F.col("name"))
    # Deduplicate first to avoid repeatedly parsing identical versions.
    versions = register.select(
        "patient_id", "full_name", "birth_date", "city"
    ).distinct()
    with_full_name = versions.withColumn("name", name).filter(
        F.col("name").contains(" ")
    )
    return with_full_name.select(
        "patient_id",
        given.alias("given"),
        family.alias("family"),
        _parse_birth_date(F.col("birth_date")).alias("born"),
        empty_to_null(_normalize_text(F.col("city"))).alias("town"),
    ).distinct()


def _add_frequencies(
    records: DataFrame, population: DataFrame, record_count: int
) -> DataFrame:
    """Add the relative frequency of each record's given name, family name and town in `population`."""
    for field in ("given", "family", "town"):
        frequency = (F.count("*") / (record_count + SMOOTHING_ID_COUNT)).alias(
            f"{field}_share"
        )
        records = lookup_non_null_keys(
            records, population.groupBy(field).agg(frequency), field, ["patient_id"]
        )
    return records


def _build_blocking_keys(demographics: DataFrame) -> DataFrame:
    """Build hashed blocking keys for each of the `EVIDENCE_TYPES`.

    `seeks` marks probe records, which search for a match under that key. `identity` distinguishes
    different people who share a key, such as twins with the same initial.
    """
    given, family, birth_date, town, position = map(
        F.col, ("given", "family", "born", "town", "place")
    )
    name = F.concat_ws(" ", given, family)
    has_full_name = F.length(given) > 1
    has_birth_date = birth_date.isNotNull()

    def build_key(
        evidence: str, condition: Column, parts: list, identity=None, is_probe=True
    ) -> Column:
        return F.struct(
            F.when(condition, F.xxhash64(F.lit(evidence), *parts)).alias("signature"),
            F.lit(EVIDENCE_TYPES.index(evidence)).alias("evidence"),
            F.lit(identity).cast("string").alias("identity"),
            F.lit(is_probe).alias("seeks"),
        )

    def explode_keys(df: DataFrame, *blocking_keys: Column) -> DataFrame:
        return df.select("record", "patient_id", F.inline(F.array(*blocking_keys)))

    # Deleting at the position past the last letter yields the unchanged name.
    deletion_positions = F.explode(F.sequence(F.lit(1), F.length(name) + 1))
    name_variant = F.sort_array(
        F.array(
            *_extract_first_and_last_words(
                F.overlay(name, F.lit(""), position, F.lit(1))
            )
        )
    )
    fuzzy_name_keys = explode_keys(
        demographics.filter(has_full_name).withColumn("place", deletion_positions),
        build_key("similar_name", has_birth_date, [name_variant, birth_date]),
        build_key(
            "name_and_town",
            town.isNotNull(),
            [name_variant, town],
            birth_date,
            is_probe=~has_birth_date,
        ),
    )
    date_digits = F.replace(birth_date.cast("string"), F.lit("-"))
    swap_invariant_date = F.struct(
        F.year(birth_date),
        F.sort_array(F.array(F.month(birth_date), F.day(birth_date))),
    )
    date_variants = [
        swap_invariant_date,
        *[F.overlay(date_digits, F.lit("?"), i) for i in range(1, 9)],
    ]
    name_and_town = [F.sort_array(F.array(given, family)), town]
    is_complete = has_full_name & has_birth_date & town.isNotNull()
    initial_and_date_keys = explode_keys(
        demographics,
        build_key(
            "initial",
            has_birth_date,
            [given[1:1], family, birth_date],
            F.when(has_full_name, given),
            is_probe=~has_full_name,
        ),
        *[
            build_key("similar_birth_date", is_complete, [*name_and_town, date])
            for date in date_variants
        ],
    )
    return union_by_name([fuzzy_name_keys, initial_and_date_keys]).dropna(
        subset="signature"
    )


def _find_block_members(signed: DataFrame) -> DataFrame:
    """Keep the members of blocks that have multiple patient ids and at least one probe record."""
    has_candidates = (F.min("patient_id") < F.max("patient_id")) & F.max("seeks")
    candidate_blocks = (
        signed.groupBy("signature").agg(has_candidates.alias("links")).filter("links")
    )
    # Deduplicate: a double letter yields the same key twice, which would cancel in the group id XOR.
    return lookup(signed, candidate_blocks, ["signature"], "left_semi").distinct()


def _add_demographics(memberships: DataFrame, demographics: Snapshot) -> DataFrame:
    """Add each record's town and an `own` struct of its demographics and their frequencies."""
    candidate_records = demographics.rows.join(memberships, "record", "left_semi")
    with_frequencies = _add_frequencies(
        candidate_records, demographics.rows, demographics.count
    )
    record_struct = F.struct(*with_frequencies.drop("record").columns).alias("own")
    return memberships.join(
        with_frequencies.select("record", "town", record_struct), "record"
    )


def _generate_candidate_pairs(members: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each probe record with the first record of its block's lowest and highest identity.

    If a block has conflicting identities, their records are also paired with the first probe
    record, and the pairs share a `group_id`. This covers every member without generating all pairs.
    """
    identity, patient_id, is_probe = map(F.col, ("identity", "own.patient_id", "seeks"))
    min_identity_record = F.min(F.struct(identity.isNull(), identity, "own"))["own"]
    max_identity_record = F.max(F.struct(identity, F.bitwise_not(patient_id), "own"))[
        "own"
    ]
    has_conflict = ~F.min(identity).eqNullSafe(F.max(identity))
    blocks = members.groupBy(*keys).agg(
        F.when(has_conflict, F.array(min_identity_record, max_identity_record))
        .otherwise(F.array(min_identity_record))
        .alias("others"),
        F.min(F.when(is_probe & patient_id.isNotNull(), F.col("own"))).alias("seeker"),
        # The same set of records can share many blocking keys and gets the same id under each.
        F.when(has_conflict, F.bit_xor(F.xxhash64("own"))).alias("group_id"),
    )
    candidates = lookup(members, blocks, keys).filter(
        is_probe | F.col("group_id").isNotNull()
    )
    representatives = F.when(is_probe, F.col("others")).otherwise(F.array("seeker"))
    return candidates.select(
        "evidence", "group_id", "own", F.explode(representatives).alias("other")
    )


def _classify_name_variant(left: Column, right: Column) -> Column:
    """Classify how two names in a block differ, as a key of `NAME_VARIANT_PROBABILITIES`."""
    sorted_names = [
        F.sort_array(F.array(record.given, record.family)) for record in (left, right)
    ]
    lengths = [
        F.length(F.concat(record.given, record.family)) for record in (left, right)
    ]
    variant_conditions = {
        "initial": F.least(F.length(left.given), F.length(right.given)) == 1,
        "same": sorted_names[0] == sorted_names[1],
        "shortened": lengths[0] != lengths[1],
    }
    return first_match(variant_conditions, "replaced")


def _compute_match_probability(
    left: Column, right: Column, name_variant: Column, record_count: int
) -> Column:
    """Estimate the probability that two records belong to the same person."""

    def name_frequency(record: Column) -> Column:
        # An initial matches about one in twelve given names.
        given_frequency = F.when(
            F.length(record.given) > 1, record.given_share
        ).otherwise(1 / 12)
        return given_frequency * record.family_share

    variant_probability = F.create_map(
        *[F.lit(item) for pair in NAME_VARIANT_PROBABILITIES.items() for item in pair]
    )[name_variant]
    name_bayes_factor = variant_probability / F.greatest(
        name_frequency(left), name_frequency(right)
    )
    birth_bayes_factor = (
        F.when(left.born == right.born, SAME_BIRTH * BIRTH_DATES)
        .when(left.born != right.born, SIMILAR_BIRTH * BIRTH_DATES / SIMILAR_DATES)
        .otherwise(MISSING_BIRTH)
    )
    town_bayes_factor = (
        F.when(left.town == right.town, SAME_TOWN_PROBABILITY / left.town_share)
        .when(left.town != right.town, 1 - SAME_TOWN_PROBABILITY)
        .otherwise(1.0)
    )
    return F.round(
        1
        / (
            1
            + record_count
            / (
                DUPLICATE_PRIOR
                * name_bayes_factor
                * birth_bayes_factor
                * town_bayes_factor
            )
        ),
        4,
    )


def _select_best_matches(members: DataFrame, record_count: int) -> DataFrame:
    """Score candidates in a population of `record_count` records and keep the best per id pair."""
    left, right, score = map(F.col, ("own", "other", "score"))
    ids = (left.patient_id, right.patient_id)
    name_variant = _classify_name_variant(left, right)
    given_name_conflict = (name_variant == "replaced") & (left.given != right.given)
    is_ambiguous = (
        F.col("group_id").isNotNull() | given_name_conflict | (score < MATCH_THRESHOLD)
    )
    best_match = F.min(
        F.struct(is_ambiguous.alias("ambiguous"), -score, "evidence", score)
    ).alias("best")
    # A block's representative may be a non-match, so also pick representatives per town.
    return (
        union_by_name(
            _generate_candidate_pairs(members, keys)
            for keys in (["signature"], ["signature", "town"])
        )
        .filter(left.patient_id != right.patient_id)
        .withColumn(
            "score", _compute_match_probability(left, right, name_variant, record_count)
        )
        .groupBy(F.greatest(*ids).alias("patient_id"), F.least(*ids).alias("match_id"))
        .agg(best_match, F.sort_array(F.collect_set("group_id")).alias("group_ids"))
        .withColumn("evidence", F.get(F.lit(EVIDENCE_TYPES), F.col("best.evidence")))
        .select(
            "patient_id",
            "match_id",
            "evidence",
            "best.score",
            "best.ambiguous",
            "group_ids",
        )
    )


def find_similar_patients(register: DataFrame) -> DataFrame:
    """Match patient ids on demographics alone, returning the best `evidence` and its `score`.

    - `similar_name`: same birth date, and names that are equal in either word order after
      deleting at most one letter from each.
    - `initial`: same birth date and family name, with a given name abbreviated to its initial.
    - `similar_birth_date`: same name and town, with one digit changed or day and month swapped.
    - `name_and_town`: similar names in the same town, where a birth date is missing.

    A match is `ambiguous` if it scores below `MATCH_THRESHOLD`, if the record matches several
    people, or if a letter of the given name is substituted, as in Tim and Tom. Matches are never
    filtered out by score, which decreases as the register grows.

    Records that match several people form a group with all of them. Together, the pairs with that
    group's id in `group_ids` cover every member, and thus every candidate for each such record.

    Columns: patient_id, match_id, evidence, score, ambiguous, group_ids.
    """
    spark = register.sparkSession
    record_id = F.monotonically_increasing_id()
    with limit_rows_per_task(spark, register.count()):
        demographics = snapshot(
            _extract_demographics(register).withColumn("record", record_id)
        )
        blocking_keys = snapshot(_build_blocking_keys(demographics.rows))
    # Each record has about 40 blocking keys, too many for tasks sized by the register's row count.
    with limit_rows_per_task(spark, blocking_keys.count):
        memberships = blocking_keys.advance(_find_block_members(blocking_keys.rows))
        members = memberships.advance(_add_demographics(memberships.rows, demographics))
        return members.advance(
            _select_best_matches(members.rows, demographics.count)
        ).rows


def find_unlinked_matches(register: DataFrame) -> DataFrame:
    """Return the `find_similar_patients` matches not transitively linked by shared identifiers.

    `person_id` is the smallest id in the connected component formed by accepted matches. It is null
    for ambiguous matches, which need manual review before merging. Group members already linked
    by identifiers may be represented by a single member.
    """
    spark = register.sparkSession
    with limit_rows_per_task(spark, register.count()):
        person_ids, matches = run_concurrently(
            spark,
            lambda: snapshot_and_clean_up(
                spark, lambda: assign_person_ids(register)
            ).rows,
            lambda: snapshot_and_clean_up(
                spark, lambda: find_similar_patients(register)
            ).rows,
        )
        matches = lookup(
            matches, person_ids.toDF("patient_id", "source"), ["patient_id"]
        )
        matches = lookup(matches, person_ids.toDF("match_id", "target"), ["match_id"])
        unlinked_matches = materialize(
            matches.filter(F.col("source") != F.col("target"))
        )
        components = connected_components(
            unlinked_matches.filter("NOT ambiguous")
        ).toDF("source", "person_id")
    joined = lookup(unlinked_matches, components, ["source"]).drop("source", "target")
    return joined.withColumn(
        "person_id", F.when(~F.col("ambiguous"), F.col("person_id"))
    )


def fuzzy_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest duplicate registrations missed by matching on email and insurance number.

    Columns: patient_id, match_id, evidence, score, ambiguous, group_ids, person_id.
    """
    return find_unlinked_matches(read_dataset(spark, data_dir, "patients"))
