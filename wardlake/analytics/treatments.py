"""Treatment analytics: monthly volume, revenue trends and frequent combinations."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.money import decimals_to_double, sum_or_zero
from wardlake.functions.text import is_blank
from wardlake.operators.cleaning import standardize_labels
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.plans.gold import with_trend
from wardlake.plans.specs import TREATMENT_RULES
from wardlake.scratch import snapshot
from wardlake.session import shuffle_partitions
from wardlake.sources.datasets import read_dataset


def monthly_treatments(treatments: DataFrame) -> DataFrame:
    """Aggregate volume and revenue per treatment and month. Only positive charges are revenue."""
    charge = F.col("charge")
    monthly_totals = (
        filter_completed(treatments, "performed_at")
        .groupBy("treatment_name", month_start("performed_at").alias("treatment_month"))
        .agg(
            F.count("*").alias("treatments"),
            sum_or_zero(F.when(charge > 0, charge)).alias("revenue"),
        )
    )
    return decimals_to_double(
        with_trend(monthly_totals, "revenue", "treatment_month", ["treatment_name"])
    )


def frequent_bundles(
    treatments: DataFrame, min_stays: int = 3, min_support: Fraction = Fraction("0.005")
) -> DataFrame:
    """Mine frequent itemsets of two or more treatments across stays using parallel FP-growth.

    Each stay's basket is a set of treatment names, so duplicate rows have no effect and its size
    is bounded by the treatment catalog.
    """
    baskets = snapshot(
        filter_completed(treatments, "admission_id")
        .filter(~is_blank("treatment_name"))
        .groupBy("admission_id")
        .agg(F.collect_set("treatment_name").alias("items"))
        .select("items")
    )
    stay_count = max(baskets.count, 1)
    min_count = max(min_stays, math.ceil(min_support * stay_count))
    fp_growth = FPGrowth(
        # Subtract 0.5 so that floating-point error cannot round the threshold up to the next count.
        minSupport=min((min_count - 0.5) / stay_count, 1.0),
        numPartitions=shuffle_partitions(treatments.sparkSession),
    )
    itemsets = fp_growth.fit(baskets.rows).freqItemsets
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), " + ").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("stays"),
        (F.col("freq") / stay_count).alias("support"),
    )


def treatment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly volume and revenue trend of each treatment."""
    return monthly_treatments(cleaned.treatments(spark, data_dir))


def treatment_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List treatments that frequently occur in the same stay, as candidates for packages."""
    raw_treatments = read_dataset(spark, data_dir, "treatments")
    return frequent_bundles(standardize_labels(raw_treatments, TREATMENT_RULES))
