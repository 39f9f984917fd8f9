"""Segment patients by clinic usage with k-means clustering."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import exact_sum
from wardlake.parallel import run_concurrently
from wardlake.plans import cleaned
from wardlake.plans.cleaned import is_completed
from wardlake.scratch import snapshot

log = logging.getLogger(__name__)

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def _stddev_or_null(col: Column) -> Column:
    """Return the population stddev, or null for a constant column to ignore rounding noise."""
    return F.when(F.min(col) < F.max(col), F.stddev_pop(col))


def segment_patients(visits: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster patients by visit count, revenue and no-show rate.

    Visit count and revenue are log-transformed, and all three features are standardized.
    """
    features = {
        "visits": F.log1p("visits"),
        "revenue": F.log1p("revenue"),
        "no_shows": F.col("no_show_share"),
    }
    patients = snapshot(
        visits.filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("visits"),
            exact_sum(F.when(is_completed(), F.col("bill_amount"))).alias("revenue"),
            (F.count_if(F.col("status") == "no_show") / F.count("*")).alias(
                "no_show_share"
            ),
        ),
        **{f"mean_{name}": F.avg(col) for name, col in features.items()},
        **{f"spread_{name}": _stddev_or_null(col) for name, col in features.items()},
    )
    if not any(patients.metrics[f"spread_{name}"] for name in features):
        log.info("Segment 0: %d patients, all alike", patients.count)
        return patients.rows.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        std = patients.metrics[f"spread_{name}"]
        return (
            (features[name] - patients.metrics[f"mean_{name}"]) / std
            if std
            else F.lit(0.0)
        )

    features_df = patients.rows.withColumn(
        "features", array_to_vector(F.array(*map(standardize, features)))
    )
    fit_tasks = [
        partial(
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit,
            features_df,
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(visits.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sizes = best_model.summary.clusterSizes
    for segment, centroid in enumerate(best_model.clusterCenters()):
        coords = ", ".join(
            f"{name} {x:+.2f}" for name, x in zip(features, centroid, strict=True)
        )
        log.info(
            "Segment %d: %d patients, scaled centre at %s",
            segment,
            sizes[segment],
            coords,
        )
    return best_model.transform(features_df).drop("features")


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by clinic usage for targeted outreach."""
    return segment_patients(cleaned.visits(spark, data_dir))
