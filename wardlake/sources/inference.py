"""Infer CSV schemas, taking column names from the headers and types from all values.

Spark's built-in inference requires the same header in every file and accepts non-numeric values
such as `NaN` as numbers. Here each value is mapped to a bitmask of the types it parses as, so a
column's candidate types are a simple bitwise AND aggregate.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import parsing
from wardlake.functions.labels import first_match

# Candidate types other than string, narrowest first, mapped to their parsers.
INFERRED_TYPES = {
    "int": parsing.read_integer,
    "bigint": parsing.read_long,
    "double": parsing.read_number,
    "date": parsing.read_date,
    "timestamp": parsing.read_timestamp,
    "boolean": parsing.read_boolean,
}


def infer_candidate_types(records: DataFrame) -> DataFrame:
    """Compute a bitmask, `fit`, of the types valid for all non-null values per file and column.

    Expects the output of `csv_exports.map_fields_by_header`.
    """
    value = F.col("value")
    value_mask = sum(
        F.when(parser(value).isNotNull(), 1 << bit).otherwise(0)
        for bit, parser in enumerate(INFERRED_TYPES.values())
    )
    cells = records.select(
        "file_name", F.explode("record").alias("column_name", "value")
    )
    type_mask = F.bit_and(F.when(value.isNotNull(), value_mask))
    return cells.groupBy("file_name", "column_name").agg(type_mask.alias("fit"))


def narrowest_type_name(type_mask: Column | str) -> Column:
    """Return the narrowest type in the bitmask, or string if none fits or there are no values."""
    conditions = {
        name: F.getbit(type_mask, F.lit(bit)) == 1
        for bit, name in enumerate(INFERRED_TYPES)
    }
    return first_match(conditions, "string")


def typed_columns(column_types: Mapping[str, str]) -> list[Column]:
    """Return the entries of the `record` map as columns parsed to the given types."""
    parsers = INFERRED_TYPES | {"string": lambda text: text}
    return [
        parsers[data_type](F.col("record")[name]).alias(name)
        for name, data_type in column_types.items()
    ]
