"""Buckets and labels shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive hour range for each part of the day; all other hours are Night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
# Exclusive upper bound for each age group; all other ages are Senior.
AGE_LIMITS = {"Child": 18, "Adult": 60}
# Inclusive rank cutoff for each revenue tier; all other ranks are Bronze.
TIER_LIMITS = {"Gold": 3, "Silver": 10}


def first_match(conditions: dict[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE expression that returns the label of the first true condition."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def _label_nulls(value: Column, label: Column, unknown: str | None) -> Column:
    return (
        label if unknown is None else F.when(value.isNull(), unknown).otherwise(label)
    )


def time_of_day(hour: Column, unknown: str | None = None) -> Column:
    """Map an hour to a part of the day. Null maps to `unknown` if given, otherwise Night."""
    conditions = {part: hour.between(*bounds) for part, bounds in DAY_PARTS.items()}
    return _label_nulls(hour, first_match(conditions, "Night"), unknown)


def age_group(age: Column, unknown: str | None = None) -> Column:
    """Map an age to Child, Adult or Senior. Null maps to `unknown` if given, otherwise Senior."""
    conditions = {group: age < limit for group, limit in AGE_LIMITS.items()}
    return _label_nulls(age, first_match(conditions, "Senior"), unknown)


def revenue_tier(rank: Column) -> Column:
    """Map a revenue rank to Gold, Silver or Bronze."""
    return first_match(
        {tier: rank <= limit for tier, limit in TIER_LIMITS.items()}, "Bronze"
    )


def trend_label(current: Column, previous: Column) -> Column:
    """Label the change as Up or Down, or Same if the values are equal or either is null."""
    return first_match({"Up": current > previous, "Down": current < previous}, "Same")


def rollup_grain() -> Column:
    """Label the grain of each row in a department and month rollup. Use inside `agg`."""
    return first_match(
        {"month": F.grouping_id() == 0, "department": F.grouping_id() == 1}, "total"
    )
