"""Tests for fuzzy patient matching on demographics. All patient records are synthetic."""

import random
from datetime import date, datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparison import fetch_sql_rows
from tests.frames import create_raw_df
from wardlake.analytics import matching
from wardlake.definitions import get_sql_definition
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup
from wardlake.session import TASK_ROWS_SETTING
from wardlake.sources.datasets import read_dataset

# Columns: patient_id, full_name, birth_date, city, email.
PATIENT_ROWS = [
    (1, "Orvsyl Pelgor", "1966-03-19", "Isk", None),
    (2, " PELGOR orvsyl", "19.03.1966", "Isk", None),
    (3, "Pelgor, Órvsl", "1966/03/19", "Ulm", None),
    (4, "O. Pelgor", "1966-03-20", "Isk", None),
    (10, "Athurn Sylume", "1970-01-01", "Isk", None),
    (11, "A. Sylume", "1970-01-01", None, None),
    (12, "Athurn Sylume", None, " ISK", None),
    (20, "Kelbra Nimdol", "1980-05-05", "Isk", None),
    (21, "Kuoixa Nimdol", "1980-05-05", "Isk", None),
    (22, "K. Nimdol", "1980-05-05", "Isk", None),
    (30, "Vexmav Tavosk", "1950-01-01", "Isk", None),
    (31, "Vexmav Tavosk", "1985-01-01", "Isk", None),
    (40, "Fynjov Rustav", "1990-01-01", "Isk", "fyn@example.org"),
    (41, "Fynjov Rustav", "1990-01-01", "Isk", " FYN@example.org"),
    (50, None, None, None, " "),
    (51, " ", None, None, " "),
    (60, "Hulwyr Zordol", "1971-03-04", "Ost", None),
    (61, "Hulwyr Zordol", "1971-04-03", "Ost", None),
    (62, "Hulwyr Zordol", "1977-03-04", "Ost", None),
    (65, "Cevquo Yalbra", "1960-01-01", "Ost", None),
    (66, "Cevquo Yabra", None, "Ost", None),
    (70, "Tim Gruber", "1955-06-07", "Isk", None),
    (71, "Tom Gruber", "1955-06-07", "Ulm", None),
    (80, "Obymav Ephtav", "1940-02-02", "Wyk", None),
    (81, "Obymav Ephtav", "1999-09-09", "Wyk", None),
    (82, "Obymav Ephtav", None, "Wyk", None),
]


def register(spark, rows):
    columns = ("patient_id", "full_name", "birth_date", "city", "email")
    records = [
        dict(zip(columns, row, strict=True), updated_at=datetime(2025, 1, 1))
        for row in rows
    ]
    return create_raw_df(spark, *records, dataset="patients")


@pytest.fixture(scope="module")
def matches(spark):
    match_rows = matching.find_unlinked_matches(
        register(spark, PATIENT_ROWS * 2)
    ).collect()
    return {(match.patient_id, match.match_id): match for match in match_rows}


def get_matched_patient_ids(matches):
    return {
        patient_id
        for pair, match in matches.items()
        if not match.ambiguous
        for patient_id in pair
    }


def test_matching_tolerates_word_order_accents_date_formats_and_missing_letter(matches):
    assert matches[2, 1].evidence == matches[3, 1].evidence == "similar_name"
    assert 1 >= matches[2, 1].score >= matches[3, 1].score >= matching.MATCH_THRESHOLD
    assert matches[2, 1].person_id == matches[3, 1].person_id == 1


def test_matching_falls_back_to_initial_or_city(matches):
    assert (matches[11, 10].evidence, matches[12, 10].evidence) == (
        "initial",
        "name_and_town",
    )


def test_matching_tolerates_transposed_mistyped_and_missing_birth_dates(matches):
    assert matches[61, 60].evidence == matches[62, 60].evidence == "similar_birth_date"
    assert [matches[pair].person_id for pair in [(61, 60), (62, 60), (66, 65)]] == [
        60,
        60,
        65,
    ]


def test_different_given_name_or_multiple_candidates_are_flagged_ambiguous(matches):
    ambiguous_matches = {
        pair: match.person_id for pair, match in matches.items() if match.ambiguous
    }
    assert ambiguous_matches == dict.fromkeys(
        [(22, 20), (22, 21), (71, 70), (82, 80), (82, 81)]
    )


def test_twins_same_name_patients_and_blank_names_are_not_merged(matches):
    assert not get_matched_patient_ids(matches) & {4, 20, 21, 22, 30, 31, 50, 51}


def test_excludes_patients_already_linked_by_identifier(matches):
    assert not get_matched_patient_ids(matches) & {40, 41}


def test_placeholder_name_produces_one_link_per_id_instead_of_all_pairs(spark):
    placeholder_rows = [
        (patient_id, "John Doe", "1970-01-01", "Isk", None)
        for patient_id in range(3000)
    ]
    links_df = matching.find_similar_patients(register(spark, placeholder_rows)).select(
        "patient_id", "match_id"
    )
    assert sorted(links_df.collect()) == [
        (patient_id, 0) for patient_id in range(1, 3000)
    ]


def test_common_name_duplicate_without_birth_date_is_flagged_despite_low_score(spark):
    names = ["Tim Pelgor", "Athurn Gruber"] * 500
    other_rows = [
        (patient_id, name, "1970-01-01", "Isk", None)
        for patient_id, name in enumerate(names, 3)
    ]
    pair = [
        (1, "Tim Gruber", "1955-06-07", "Isk", None),
        (2, "Tim Gruber", None, "Isk", None),
    ]
    links_df = matching.find_similar_patients(
        register(spark, pair + other_rows)
    ).filter("patient_id = 2")
    assert [(m.match_id, m.ambiguous, m.score < 0.01) for m in links_df.collect()] == [
        (1, True, True)
    ]


def test_ambiguous_groups_include_all_members_without_listing_all_pairs(spark):
    birth_dates = [f"{1940 + n}-{n:02}-{n + 13}" for n in range(1, 11)] + [None] * 10
    rows = [
        (patient_id, "Anna Pelgor", dob, "Wyk", None)
        for patient_id, dob in enumerate(birth_dates)
    ]
    triplets = enumerate(["Kelbra", "Kolvex", "Kuoixa", "K."], 30)
    rows += [
        (patient_id, f"{given_name} Nimdol", "1980-05-05", "Isk", None)
        for patient_id, given_name in triplets
    ]
    links = matching.find_similar_patients(register(spark, rows)).collect()
    groups = {}
    assert {link.match_id for link in links if link.patient_id == 10} == set(range(10))
    assert {link.match_id for link in links if link.patient_id == 33} == {30, 31, 32}
    for link in links:
        (group_id,) = link.group_ids
        groups.setdefault(group_id, set()).update((link.patient_id, link.match_id))
    assert sorted(groups.values(), key=min) == [set(range(20)), {30, 31, 32, 33}]
    assert all(link.ambiguous for link in links) and len(links) <= 2 * len(rows)


def test_demographic_matching_recovers_identifier_based_clusters(spark, medium_dir):
    clusters = fetch_sql_rows(
        get_sql_definition("patient_identity_clusters"), medium_dir
    )
    person_by_patient = {patient_id: person_id for patient_id, person_id, _ in clusters}
    links_df = matching.find_similar_patients(
        read_dataset(spark, medium_dir, "patients")
    )
    edges_df = (
        links_df.filter("NOT ambiguous")
        .select("patient_id", "match_id")
        .toDF("source", "target")
    )
    components = dict(connected_components(edges_df).collect())
    known_pairs = [
        (patient_id, person_id)
        for patient_id, person_id in person_by_patient.items()
        if patient_id != person_id
    ]
    assert (
        mean(
            components.get(patient_id, patient_id) == components.get(person_id)
            for patient_id, person_id in known_pairs
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [5000, 50_000])
def test_matching_has_high_recall_and_few_false_positives_at_scale(
    spark, medium_dir, size
):
    query = """SELECT split_part(trim(full_name), ' ', 1), split_part(trim(full_name), ' ', 2), city
        FROM patients WHERE full_name NOT SIMILAR TO '.*[,.].*| *' ORDER BY ALL"""
    rng = random.Random(1)
    columns = [
        rng.choices(column, k=size)
        for column in zip(*fetch_sql_rows(query, medium_dir))
    ]
    birth_dates = [
        str(date(1940, 1, 1) + timedelta(rng.randrange(25_000))) for _ in range(size)
    ]
    base_rows = [
        (patient_id, f"{given_name} {family_name}", dob, city, None)
        for patient_id, (given_name, family_name, city, dob) in enumerate(
            zip(*columns, birth_dates, strict=True)
        )
    ]
    duplicate_rows = [
        (size + n, name[:-1] if n % 3 else name, dob, city if n % 5 else "Ulm", None)
        for n, name, dob, city, _ in base_rows[:500]
    ]
    # Without a matching birth date, same-name records must share a city to become candidates.
    rows_with_city = [row for row in base_rows[500:] if (row[3] or "").strip()][:400]
    missing_dob_rows = [
        (2 * size + n, name, None, city, None)
        for n, name, _, city, _ in rows_with_city[:200]
    ]
    mistyped_dob_rows = [
        (2 * size + n, name, f"{dob[:3]}{9 - int(dob[3])}{dob[4:]}", city, None)
        for n, name, dob, city, _ in rows_with_city[200:]
    ]
    patients_df = register(
        spark, base_rows + duplicate_rows + missing_dob_rows + mistyped_dob_rows
    )
    links = matching.find_similar_patients(patients_df).collect()
    id_offsets = [
        link.patient_id - link.match_id for link in links if not link.ambiguous
    ]
    assert id_offsets.count(size) >= 0.95 * len(duplicate_rows)
    assert (
        len(id_offsets) - id_offsets.count(size) - id_offsets.count(2 * size)
        <= size / 2500
    )
    matched_ids = {
        link.match_id for link in links if link.patient_id - link.match_id == 2 * size
    }
    assert matched_ids == {row[0] for row in rows_with_city}
    assert all(
        link.ambiguous for link in links if link.score < matching.MATCH_THRESHOLD
    )


def test_signature_partition_sizes_are_bounded(spark, medium_dir, monkeypatch):
    expected = matching.find_similar_patients(
        read_dataset(spark, medium_dir, "patients")
    ).collect()
    session = spark.newSession()
    rows_per_task = 4000
    max_partition_sizes = []
    session.conf.set(TASK_ROWS_SETTING, rows_per_task)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = session.conf.getAll

    def lookup_spy(signatures_df, shared_df, keys, how="left"):
        if how == "left_semi":
            for df in (signatures_df, signatures_df.select("signature").distinct()):
                sizes_df = df.groupBy(F.spark_partition_id()).agg(
                    F.count("signature").alias("rows")
                )
                max_partition_sizes.append(sizes_df.agg(F.max("rows")).first()[0])
        return lookup(signatures_df, shared_df, keys, how)

    monkeypatch.setattr(matching, "lookup", lookup_spy)
    links = matching.find_similar_patients(
        read_dataset(session, medium_dir, "patients")
    ).collect()
    assert (
        len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 2 * rows_per_task
    )
    assert sorted(links) == sorted(expected)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_match_pairs_are_unique_with_higher_id_first(spark, request, data):
    match_rows = matching.fuzzy_patient_matching(
        spark, request.getfixturevalue(data)
    ).collect()
    assert len({(match.patient_id, match.match_id) for match in match_rows}) == len(
        match_rows
    )
    assert all(m.patient_id > m.match_id and 0 <= m.score <= 1 for m in match_rows)
    assert all(m.match_id >= m.person_id for m in match_rows if not m.ambiguous)
