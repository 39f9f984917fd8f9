"""Test data quality rules and quality gates."""

import math

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from wardlake.functions.columns import MissingColumnsError
from wardlake.operators.quality import (
    QualityGate,
    Unique,
    NoNulls,
    NotEmpty,
    Positive,
    QualityGateError,
    ValidValues,
    check_rules,
)

SCHEMA = "id int, amount double, status string"
ROWS = [
    (1, 5.0, "done"),
    (1, 0.0, "Done"),
    (None, math.nan, None),
    (None, None, "done"),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


@pytest.mark.parametrize(
    ("rule", "violations", "passed"),
    [
        (NotEmpty(), 0, True),
        (NoNulls("id"), 2, False),
        (NoNulls("amount"), 1, False),
        (NoNulls("id", tolerance=0.5), 2, True),
        (NoNulls("id", tolerance=0.49), 2, False),
        (Unique("id"), 2, False),
        (Positive("amount"), 1, False),
        (Positive("amount", missing_fails=True), 3, False),
        (Positive("status"), 0, True),
        (ValidValues("status", ("done",)), 1, False),
        (ValidValues("status", ("done", "Done")), 0, True),
        (ValidValues("status", ("done", "Done"), missing_fails=True), 1, False),
    ],
    ids=repr,
)
def test_rule_counts_violations(rows, rule, violations, passed):
    report_df = check_rules(rows, [rule]).select("rows_checked", "violations", "passed")
    assert_rows_equal(report_df, [(4, violations, passed)])


def test_empty_table_fails_only_not_empty_rule(spark):
    report_df = check_rules(create_df(spark, SCHEMA, []), [NotEmpty(), Unique("id")])
    assert_rows_equal(
        report_df,
        [
            ("not_empty", None, 0, 1, False, False),
            ("no_duplicates", "id", 0, 0, True, False),
        ],
    )


def test_expected_group_is_checked_even_when_empty(spark, rows):
    groups_df = create_df(spark, "status string", [("done",), ("lost",), (None,)])
    report_df = check_rules(rows, [NotEmpty()], by=["status"], groups=groups_df)
    assert_rows_equal(
        report_df.select("status", "rows_checked", "gate_passed"),
        [("done", 2, True), ("lost", 0, False), (None, 1, True)],
    )


def test_missing_column_raises_unless_optional(rows):
    rules = (NoNulls("ward"), NotEmpty())
    with pytest.raises(MissingColumnsError, match="ward"):
        QualityGate("bronze", rules, enforced=False).check(rows)
    assert QualityGate("bronze", rules, optional=("ward",)).check(rows)


def test_rule_column_name_is_case_insensitive(rows):
    assert_rows_equal(
        check_rules(rows, [Positive("AMOUNT")]).select("violations"), [(1,)]
    )


def test_gate_raises_when_no_rules_apply(rows):
    with pytest.raises(ValueError, match="None of the rules"):
        QualityGate("bronze", (NoNulls("ward"),), optional=("ward",)).check(rows)


def test_gate_checks_all_rules_before_raising(rows, logged):
    gate = QualityGate("silver", (NoNulls("id"), NotEmpty(), Positive("amount")))
    with pytest.raises(QualityGateError, match="^Quality FAILED: silver!$") as exc_info:
        gate.check(rows)
    assert exc_info.value.violations == {"no_nulls(id)": 2, "positive(amount)": 1}
    assert "not_empty(): 0 violations in 4 rows" in logged.text


def test_unenforced_gate_returns_result_without_raising(rows):
    assert QualityGate("silver", (NoNulls("id"),), enforced=False).check(rows) is False
    assert QualityGate("silver", (NotEmpty(),), enforced=False).check(rows) is True
