"""Column profiling: completeness, cardinality and parse failures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import sum_or_zero
from wardlake.functions.parsing import PARSERS
from wardlake.functions.text import is_blank
from wardlake.operators.joins import union_by_name
from wardlake.plans.specs import APPOINTMENT_RULES
from wardlake.sources.datasets import read_dataset


def profile_string_columns(
    df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Profile all string columns in one scan, counting parse failures for those in `expected_types`.

    Values are counted first, so each distinct value is measured and parsed only once.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    column = F.col("column_name")
    value = F.col("value")
    row_count = F.col("count")
    value_counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy(column, value)
        .count()
    )
    # Ensure that every column gets an output row, even if the input is empty.
    placeholder_rows = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)).alias("column_name")
    )
    is_unparseable = F.coalesce(
        *[
            F.when(column == name, PARSERS[type_name](value).isNull())
            for name, type_name in expected_types.items()
        ],
        F.lit(False),
    )
    parse_failure_count = sum_or_zero(
        F.when(value.isNotNull() & is_unparseable, row_count)
    )
    return (
        union_by_name([value_counts, placeholder_rows])
        .groupBy(column)
        .agg(
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(is_blank(value), row_count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.when(column.isin(*expected_types), parse_failure_count).alias(
                "unreadable_rows"
            ),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the raw appointment feed."""
    return profile_string_columns(
        read_dataset(spark, data_dir, "raw_appointments"), APPOINTMENT_RULES.types
    )
