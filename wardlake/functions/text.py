"""Normalize labels and column names. Trimming removes only spaces, not tabs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR_PATTERN = "[^a-z0-9]+"


def title_label(text: Column | str) -> Column:
    """Strip outer spaces and capitalize each space-separated word: `Women's Health`."""
    return F.initcap(F.trim(text))


def lower_label(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def upper_label(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces; null for null input."""
    return F.trim(text) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def column_name(heading: str) -> str:
    """Turn a heading into a column name: `Wait time (mins)` gives `wait_time_mins`."""
    return re.sub(_SEPARATOR_PATTERN, "_", heading.lower()).strip("_")


def standard_name(heading: Column) -> Column:
    """Apply the `column_name` normalization to a column of header strings."""
    return F.btrim(
        F.regexp_replace(F.lower(heading), _SEPARATOR_PATTERN, "_"), F.lit("_")
    )
