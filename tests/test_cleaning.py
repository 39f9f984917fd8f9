"""Tests for the cleaning steps and the order in which they are applied."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.frames import create_raw_df, create_df, message
from wardlake.functions.columns import MissingColumnsError
from wardlake.operators.cleaning import (
    clean,
    count_invalid,
    get_invalid_rows,
    get_valid_rows,
)
from wardlake.operators.history import build_state_history
from wardlake.operators.lineage import with_lineage
from wardlake.plans.specs import APPOINTMENT_RULES
from wardlake.sources.datasets import read_dataset

LATER_TIMESTAMP = datetime(2025, 7, 1)


def test_dedup_keeps_latest_received_at_then_highest_ingest_seq(spark):
    raw_df = create_raw_df(
        spark,
        message(1, appointment_id=7, received_at=LATER_TIMESTAMP),
        message(2, appointment_id=7, received_at=LATER_TIMESTAMP),
        message(3, appointment_id=7),
    )
    assert_rows_equal(clean(raw_df, APPOINTMENT_RULES).select("ingest_seq"), [(2,)])


def test_dedup_keeps_older_valid_version_over_newer_invalid_version(spark):
    raw_df = create_raw_df(
        spark,
        message(1),
        message(2, appointment_id=1, received_at=LATER_TIMESTAMP, bill_amount="0"),
    )
    assert_rows_equal(
        clean(raw_df, APPOINTMENT_RULES).select("ingest_seq", "bill_amount"),
        [(1, 10.0)],
    )


def test_fills_missing_and_unparseable_values_with_defaults(spark):
    raw_df = create_raw_df(
        spark,
        message(1),
        message(2, rating="4/5", tip_amount=float("nan")),
        message(3, rating="1", tip_amount=2.0),
    )
    filled_df = clean(raw_df, APPOINTMENT_RULES).select("rating", "tip_amount")
    assert_rows_equal(filled_df, [(4.0, 0.0), (4.0, 0.0), (1.0, 2.0)])


def test_flags_saturday_and_sunday_as_weekend(spark):
    rows = [
        message(day, visit_date=f"2025-03-{day} 12:00:00") for day in (14, 15, 16, 17)
    ]
    visits_df = clean(
        create_raw_df(spark, *rows, message(0, visit_date="soon")), APPOINTMENT_RULES
    )
    assert_rows_equal(
        visits_df.select("ingest_seq", "is_weekend"),
        [(14, False), (15, True), (16, True), (17, False), (0, None)],
    )


def test_skips_missing_optional_columns_and_preserves_extra_columns(spark):
    schema = "appointment_id string, doctor_id int, bill_amount int, visit_date date, ward string"
    raw_df = create_df(spark, schema, [("A-1", 1, 5, date(2025, 1, 2), " west ")])
    with pytest.raises(MissingColumnsError):
        clean(raw_df, APPOINTMENT_RULES)
    required_columns = ["department", "city", "status", "gender", "wait_time_mins"]
    raw_df = raw_df.selectExpr(
        "*", *[f"string(NULL) AS {name}" for name in required_columns]
    )
    visit = clean(raw_df, APPOINTMENT_RULES).first().asDict()
    assert (visit["bill_amount"], visit["ward"]) == (5.0, " west ")
    assert visit["visit_date"] == datetime(2025, 1, 2)
    assert not {"tip_amount", "age_group"} & set(visit)
    assert {"tip_amount", "age"} <= set(APPOINTMENT_RULES.absent_from(raw_df))


def test_dedup_without_version_columns_is_independent_of_row_order(spark):
    versions = [message(1, bill_amount=str(amount)) for amount in range(1, 9)]

    def get_deduped_bill_amount(rows):
        unversioned_df = create_raw_df(spark, *rows).drop("received_at", "ingest_seq")
        return (
            clean(with_lineage(unversioned_df, "test"), APPOINTMENT_RULES)
            .first()
            .bill_amount
        )

    assert get_deduped_bill_amount(versions) == get_deduped_bill_amount(
        reversed(versions)
    )


def test_dedup_without_version_columns_keeps_latest_load(spark):
    versions = [
        message(1, bill_amount=str(day), received_at=LATER_TIMESTAMP.replace(day=day))
        for day in (1, 9, 5)
    ]
    loads_df = (
        create_raw_df(spark, *versions)
        .drop("ingest_seq")
        .withColumnRenamed("received_at", "_loaded_at")
    )
    assert clean(loads_df, APPOINTMENT_RULES).first().bill_amount == 9.0


def test_unknown_age_and_time_use_configured_label(spark):
    rules = replace(APPOINTMENT_RULES, unknown_label="Unknown")
    visit = clean(
        create_raw_df(spark, message(1, age="old", visit_date=None)), rules
    ).first()
    assert (visit.age_group, visit.time_of_day) == ("Unknown", "Unknown")


def test_rejected_rows_preserve_raw_values_and_list_all_reasons(spark):
    raw_df = create_raw_df(
        spark,
        message(1, appointment_id=None, doctor_id=None, bill_amount="$80"),
        message(2, bill_amount=" -1"),
        message(3, bill_amount=None),
        message(4),
    )
    assert_rows_equal(
        get_invalid_rows(raw_df, APPOINTMENT_RULES).select("bill_amount", "reasons"),
        [
            (
                "$80",
                [
                    "missing_appointment_id",
                    "missing_doctor_id",
                    "unreadable_bill_amount",
                ],
            ),
            (" -1", ["non_positive_bill_amount"]),
            (None, ["missing_bill_amount"]),
        ],
    )


def test_every_row_is_either_valid_or_rejected(spark, awkward_dir):
    raw_df = read_dataset(spark, awkward_dir, "appointment_updates")
    rejected_df = get_invalid_rows(raw_df, APPOINTMENT_RULES).select("ingest_seq")
    combined_df = (
        get_valid_rows(raw_df, APPOINTMENT_RULES)
        .select("ingest_seq")
        .union(rejected_df)
    )
    assert sorted(combined_df.collect()) == sorted(
        raw_df.select("ingest_seq").collect()
    )
    assert tuple(count_invalid(raw_df, APPOINTMENT_RULES).first()) == (
        raw_df.count(),
        rejected_df.count(),
    )


def test_result_is_independent_of_partitioning(spark, awkward_dir):
    raw_df = read_dataset(spark, awkward_dir, "raw_appointments")
    expected = list(map(tuple, clean(raw_df, APPOINTMENT_RULES).collect()))
    assert_rows_equal(
        clean(raw_df.repartition(13, F.rand(1)), APPOINTMENT_RULES), expected
    )


def test_all_rows_in_batch_share_lineage_metadata(spark):
    lineage_rows = (
        with_lineage(spark.range(100), "front_desk").drop("id").distinct().collect()
    )
    ((loaded_at, source, layer, batch_id),) = lineage_rows
    assert (source, layer, batch_id) == (
        "front_desk",
        "bronze",
        f"{loaded_at:%Y%m%d_%H%M%S}",
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_reverting_to_earlier_state_creates_new_version(request, session):
    spark = request.getfixturevalue(session)
    states = ["a", "a", None, None, "a"]
    rows = [(1, seq, state) for seq, state in enumerate(states)]
    versions_df = create_df(spark, "id int, at int, state string", rows)
    assert_rows_equal(
        build_state_history(versions_df.union(versions_df), "id", ["at"], ["state"]),
        [
            (1, 1, "a", 0, 2, False),
            (1, 2, None, 2, 4, False),
            (1, 3, "a", 4, None, True),
        ],
    )
