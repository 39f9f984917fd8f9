"""Declarative data quality rules, all evaluated in a single aggregation."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import get_column_types, resolve_columns
from wardlake.functions.parsing import read_number
from wardlake.operators.cleaning import CleaningRules, is_invalid
from wardlake.operators.joins import lookup

log = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when a layer fails a quality gate. `violations` maps each failed rule to its count."""

    def __init__(self, layer: str, violations: dict[str, int]):
        super().__init__(f"Quality FAILED: {layer}!")
        self.layer = layer
        self.violations = violations


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for quality rules. A rule passes if violations <= row count * `tolerance`."""

    name: ClassVar[str]
    tolerance: float = field(default=0.0, kw_only=True)

    @abstractmethod
    def violations(self, df: DataFrame) -> Column:
        """Return an aggregate expression that counts this rule's violations in `df`."""

    def subject(self) -> str | None:
        """Return the name of the column this rule checks, if any."""
        return None


@dataclass(frozen=True)
class ColumnRule(Rule):
    """Base class for rules that check a single column."""

    column: str

    def subject(self) -> str:
        return self.column


@dataclass(frozen=True)
class NotEmpty(Rule):
    """Require at least one row."""

    name = "not_empty"

    def violations(self, df: DataFrame) -> Column:
        return (F.count("*") == 0).cast("bigint")


@dataclass(frozen=True)
class NoNulls(ColumnRule):
    """Require the column to contain no nulls."""

    name = "no_nulls"

    def violations(self, df: DataFrame) -> Column:
        return F.count_if(F.isnull(self.column))


@dataclass(frozen=True)
class Positive(ColumnRule):
    """Require values above 0. Null, NaN and unparsable strings pass unless `missing_fails`."""

    name = "positive"
    missing_fails: bool = False

    def violations(self, df: DataFrame) -> Column:
        value = F.col(self.column)
        is_string = get_column_types(df)[self.column.lower()] == "string"
        number = read_number(value) if is_string else value
        is_missing = number.isNull() | F.isnan(number)
        return F.count_if(
            (is_missing | (number <= 0)) if self.missing_fails else number <= 0
        )


@dataclass(frozen=True)
class Unique(ColumnRule):
    """Require unique values, treating nulls as equal. Each extra occurrence is a violation."""

    name = "no_duplicates"

    def violations(self, df: DataFrame) -> Column:
        has_null = (F.count_if(F.isnull(self.column)) > 0).cast("bigint")
        return F.count("*") - F.count_distinct(self.column) - has_null


@dataclass(frozen=True)
class ValidValues(ColumnRule):
    """Require values to exactly match one of `allowed`. Nulls pass unless `missing_fails`."""

    name = "valid_values"
    allowed: tuple[str, ...]
    missing_fails: bool = False

    def violations(self, df: DataFrame) -> Column:
        is_disallowed = ~F.col(self.column).isin(*self.allowed)
        return F.count_if(F.coalesce(is_disallowed, F.lit(self.missing_fails)))


@dataclass(frozen=True)
class ValidRows(Rule):
    """Require every row to be valid under the cleaning `rules`."""

    name = "valid_rows"
    rules: CleaningRules

    def violations(self, df: DataFrame) -> Column:
        return F.count_if(is_invalid(df, self.rules))


# Rule types that can be referenced by name in a configuration file.
RULE_KINDS = {
    cls.name: cls for cls in (NotEmpty, NoNulls, Positive, Unique, ValidValues)
}


def get_applicable_rules(
    df: DataFrame, rules: Sequence[Rule], optional: Sequence[str] = ()
) -> list[Rule]:
    """Filter out rules on missing `optional` columns; raise if any other rule column is missing."""
    present_cols = resolve_columns(
        df, filter(None, [rule.subject() for rule in rules]), optional
    )
    return [rule for rule in rules if rule.subject() in (None, *present_cols)]


def check_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each rule on `df`, optionally grouped by the `by` columns.

    `groups` lists the group keys to report, so that empty groups are checked too.
    Raises if a rule references a column that is missing from `df`.

    Output columns: the `by` columns, rule_name, column_name, rows_checked, violations, passed and
    gate_passed, which is true if all rules passed for the group.
    """
    rules = get_applicable_rules(df, rules)
    if not rules:
        raise ValueError(f"None of the rules applies to the columns {df.columns}")
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("rows_checked"),
        F.array(*[rule.violations(df) for rule in rules]).alias("_violations"),
    )
    if groups is not None:
        empty_group_violations = F.lit(
            [int(isinstance(rule, NotEmpty)) for rule in rules]
        )
        counts_df = lookup(groups, counts_df, by).select(
            *by,
            F.zeroifnull("rows_checked").alias("rows_checked"),
            F.coalesce("_violations", empty_group_violations).alias("_violations"),
        )
    results = F.array(
        *[
            _build_rule_result(rule, F.col("_violations")[i])
            for i, rule in enumerate(rules)
        ]
    )
    return counts_df.select(*by, results.alias("_outcomes")).select(
        *by, F.inline("_outcomes"), F.array_min("_outcomes.passed").alias("gate_passed")
    )


def _build_rule_result(rule: Rule, violations: Column) -> Column:
    row_count = F.col("rows_checked")
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.lit(rule.subject()).cast("string").alias("column_name"),
        row_count,
        violations.alias("violations"),
        (violations <= row_count * rule.tolerance).alias("passed"),
    )


@dataclass(frozen=True)
class QualityGate:
    """A set of quality rules for a layer. Failures raise only if the gate is `enforced`.

    Rules on `optional` columns are skipped when those columns are missing.
    """

    layer: str
    rules: tuple[Rule, ...]
    enforced: bool = True
    optional: tuple[str, ...] = ()

    def check(self, df: DataFrame) -> bool:
        """Evaluate and log each rule, and return whether all passed.

        Raises `QualityGateError` if a rule fails and the gate is enforced.
        """
        failed_rules = {}
        for result in check_rules(
            df, get_applicable_rules(df, self.rules, self.optional)
        ).collect():
            label = f"{result.rule_name}({result.column_name or ''})"
            log.log(
                logging.INFO if result.passed else logging.WARNING,
                "%s gate, %s: %d violations in %d rows",
                self.layer,
                label,
                result.violations,
                result.rows_checked,
            )
            if not result.passed:
                failed_rules[label] = result.violations
        log.info("%s gate %s", self.layer, "failed" if failed_rules else "passed")
        if failed_rules and self.enforced:
            raise QualityGateError(self.layer, failed_rules)
        return not failed_rules
