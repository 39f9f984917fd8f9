"""Rule-driven transformations for cleaning raw data.

Column names are matched case-insensitively, and columns without rules pass through unchanged.
A step fails if a column referenced by its rules is missing, unless that column is optional.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import labels
from wardlake.functions.columns import get_column_types, resolve_columns, quoted
from wardlake.functions.parsing import parse_or_cast
from wardlake.functions.planning import prevent_inlining
from wardlake.functions.text import lower_label, title_label, upper_label
from wardlake.operators.dedup import latest_per_key, deduplicate_by_key
from wardlake.operators.lineage import LINEAGE_COLUMNS

CALENDAR_COLUMNS = (
    "event_hour",
    "event_month",
    "event_date",
    "is_weekend",
    "time_of_day",
)
DERIVED_COLUMNS = (*LINEAGE_COLUMNS, *CALENDAR_COLUMNS, "age_group")


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning and validation rules for a dataset.

    Attributes:
        key: The column that identifies a record.
        version_order: Columns that increase with each version. Empty if rows that share a key
            are exact duplicates.
        types: Target type per column, from those in `functions.parsing.PARSERS`.
        required: Columns that must be non-null for a row to be valid.
        positive: Columns that must be greater than 0 for a row to be valid.
        allowed: Allowed values per column, checked after standardization. Nulls pass this check.
        fill: Default value per column for null and NaN.
        title_case, lower_case, upper_case: Label columns to trim and convert to that case.
        time_column, age_column: Source columns for the derived calendar columns and age group.
        unknown_label: Label to use for a missing time of day or age group.
        optional: Columns that may be missing from the dataset; their rules are then skipped.
    """

    key: str
    version_order: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    fill: Mapping[str, float | str] = field(default_factory=dict)
    title_case: tuple[str, ...] = ()
    lower_case: tuple[str, ...] = ()
    upper_case: tuple[str, ...] = ()
    time_column: str | None = None
    age_column: str | None = None
    unknown_label: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All columns referenced by these rules."""
        referenced = {self.key, self.time_column, self.age_column}.union(
            self.version_order, self.types, self.required, self.positive, self.fill
        )
        referenced.update(
            self.allowed, self.title_case, self.lower_case, self.upper_case
        )
        return sorted(referenced - {None})

    def needing_only(self, *columns: str) -> "CleaningRules":
        """Return a copy of the rules in which every column except `columns` is optional."""
        return replace(self, optional=tuple(sorted(set(self.columns) - set(columns))))

    def present(self, df: DataFrame, names: Iterable[str | None]) -> list[str]:
        """Return the `names` that exist in `df`; raise if a non-optional column is missing."""
        return resolve_columns(df, filter(None, names), self.optional)

    def absent_from(self, df: DataFrame) -> list[str]:
        """Return the optional columns referenced by these rules that are missing from `df`."""
        return sorted(set(self.columns) - set(self.present(df, self.columns)))


def _build_type_conversions(df: DataFrame, rules: CleaningRules) -> dict[str, Column]:
    source_types = get_column_types(df)
    return {
        name: parse_or_cast(F.col(name), source_types[name.lower()], rules.types[name])
        for name in rules.present(df, rules.types)
    }


def _build_label_expressions(df: DataFrame, rules: CleaningRules) -> dict[str, Column]:
    styles = {
        title_label: rules.title_case,
        lower_label: rules.lower_case,
        upper_label: rules.upper_case,
    }
    return {
        name: style(name)
        for style in styles
        for name in rules.present(df, styles[style])
    }


def _is_unknown(df: DataFrame, rules: CleaningRules, name: str) -> Column:
    label = _build_label_expressions(df, rules).get(name, F.col(name))
    return label.isNotNull() & ~label.isin(*rules.allowed[name])


def convert_types(
    df: DataFrame, rules: CleaningRules, filtered: Sequence[str] = ()
) -> DataFrame:
    """Convert columns to their target types. Unparseable values become null instead of failing.

    Pass columns used in a downstream filter as `filtered` so Spark does not parse them twice.
    """
    conversions = _build_type_conversions(df, rules)
    typed_df = df.withColumns(conversions)
    for name in filtered:
        if name in conversions:
            typed_df = typed_df.withColumn(name, prevent_inlining(F.col(name)))
    return typed_df


def is_valid(typed_df: DataFrame, rules: CleaningRules) -> Column:
    """Return a predicate for rows that pass the `required`, `positive` and `allowed` checks."""
    checks = [F.isnotnull(name) for name in rules.present(typed_df, rules.required)]
    checks += [F.col(name) > 0 for name in rules.present(typed_df, rules.positive)]
    checks += [
        ~_is_unknown(typed_df, rules, name)
        for name in rules.present(typed_df, rules.allowed)
    ]
    return reduce(and_, checks, F.lit(True))


def drop_invalid(typed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop rows that fail validation."""
    return typed_df.filter(is_valid(typed_df, rules))


def fill_missing(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Replace null and NaN with the configured default values."""
    defaults = {name: rules.fill[name] for name in rules.present(df, rules.fill)}
    return df.na.fill(defaults) if defaults else df


def keep_latest(
    df: DataFrame, rules: CleaningRules, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest version of each key in each group of the `within` columns.

    If any version column is missing, ties are broken by latest load time and then by a content
    hash, so the result never depends on row order.
    """
    keys = [*within, rules.key]
    if not rules.version_order:
        return deduplicate_by_key(df, keys)
    order: list[Column | str] = list(rules.present(df, rules.version_order))
    if len(order) < len(rules.version_order):
        data_cols = [name.lower() for name in df.columns if name not in LINEAGE_COLUMNS]
        row_json = F.to_json(
            F.struct(*[F.col(quoted(name)).alias(name) for name in data_cols])
        )
        order += [
            *resolve_columns(df, ["_loaded_at"], LINEAGE_COLUMNS),
            F.xxhash64(row_json),
        ]
    return latest_per_key(df, keys, order)


def standardize_labels(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Trim label columns and normalize their case."""
    return df.withColumns(_build_label_expressions(df, rules))


def add_calendar(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add the hour, month, date, weekend flag and time of day derived from the time column."""
    if not rules.present(df, [rules.time_column]):
        return df
    timestamp = F.col(rules.time_column)
    hour = F.hour(timestamp)
    date = timestamp.cast("date")
    time_of_day = labels.time_of_day(hour, rules.unknown_label)
    values = hour, F.month(date), date, F.weekday(date) >= 5, time_of_day
    return df.withColumns(dict(zip(CALENDAR_COLUMNS, values, strict=True)))


def add_age_group(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add `age_group`, derived from the age column."""
    if not rules.present(df, [rules.age_column]):
        return df
    age_group = labels.age_group(F.col(rules.age_column), rules.unknown_label)
    return df.withColumn("age_group", age_group)


def get_valid_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Convert types and return all valid rows, without deduplicating."""
    return drop_invalid(convert_types(raw_df, rules, filtered=rules.positive), rules)


def _build_violation_conditions(
    raw_df: DataFrame, rules: CleaningRules, wording: Mapping[str, str]
) -> dict[str, Column]:
    conversions = _build_type_conversions(raw_df, rules)
    violations = {}
    for name in rules.present(raw_df, (*rules.required, *rules.positive)):
        alias = wording.get(name, name)
        value = conversions.get(name, F.col(name))
        violations[f"missing_{alias}"] = F.isnull(name)
        if name in conversions:
            violations[f"unreadable_{alias}"] = F.isnotnull(name) & value.isNull()
        if name in rules.positive:
            violations[f"non_positive_{alias}"] = value <= 0
    for name in rules.present(raw_df, rules.allowed):
        violations[f"unknown_{wording.get(name, name)}"] = _is_unknown(
            raw_df, rules, name
        )
    return violations


def is_invalid(raw_df: DataFrame, rules: CleaningRules) -> Column:
    """Return a predicate for the rows of `raw_df` that fail validation."""
    return reduce(
        or_, _build_violation_conditions(raw_df, rules, {}).values(), F.lit(False)
    )


def get_invalid_rows(
    raw_df: DataFrame, rules: CleaningRules, wording: Mapping[str, str] | None = None
) -> DataFrame:
    """Return invalid rows with their raw values and a `reasons` array of all rule violations.

    Each reason is `missing_`, `unreadable_`, `non_positive_` or `unknown_`, followed by the column
    name or its alias in `wording`.
    """
    violations = _build_violation_conditions(raw_df, rules, wording or {})
    reasons = F.array(
        *[F.when(condition, reason) for reason, condition in violations.items()]
    )
    invalid_df = raw_df.filter(is_invalid(raw_df, rules))
    return invalid_df.withColumn(
        "reasons", F.array_compact(reasons).cast("array<string>")
    )


def clean(
    raw_df: DataFrame, rules: CleaningRules, within: Sequence[str] = ()
) -> DataFrame:
    """Apply all cleaning steps in one scan and one shuffle.

    Validation runs before deduplication, so an older valid version is kept if the latest is invalid.
    """
    return (
        get_valid_rows(raw_df, rules)
        .transform(fill_missing, rules)
        .transform(keep_latest, rules, within)
        .transform(standardize_labels, rules)
        .transform(add_calendar, rules)
        .transform(add_age_group, rules)
    )


def count_invalid(
    raw_df: DataFrame, rules: CleaningRules, by: Sequence[Column] = ()
) -> DataFrame:
    """Count `rows_read` and `invalid_rows`, reading only the columns needed for validation."""
    typed_df = convert_types(raw_df, rules)
    return typed_df.groupBy(*by).agg(
        F.count("*").alias("rows_read"),
        (F.count("*") - F.count_if(is_valid(typed_df, rules))).alias("invalid_rows"),
    )
