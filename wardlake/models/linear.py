"""Linear models on categorical features, with a random effect per doctor or patient.

Feature hashing keeps the model size fixed and needs no vocabulary: null or unseen categories have
no effect. Rows with identical features are aggregated into one weighted row, so the solver iterates
over these groups instead of the full dataset. ID cardinality grows with the data, so IDs are
excluded from the model; their effects are computed in a separate table and joined back.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup, lookup_non_null_keys
from wardlake.scratch import materialize, snapshot

NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 25
# Ridge penalty in equivalent rows: regularizes small training sets and is negligible on large ones.
RIDGE_ROWS = 10.0


def fit_and_score(
    df: DataFrame,
    keep: Sequence[Column | str],
    target: Column,
    features: Mapping[str, Column],
    fallback: float,
    logistic: bool = False,
) -> DataFrame:
    """Train on rows with a non-null `target`; return `keep`, `target` and `score` for all rows.

    String and boolean features are categorical; numeric features are continuous. Logistic scores
    are log-odds. Without usable training data, every score is `fallback`.
    """
    feature_cols = [col.alias(name) for name, col in features.items()]
    examples = snapshot(
        df.select(*keep, target.cast("double").alias("target"), *feature_cols),
        known=F.count("target"),
        lowest=F.min("target"),
        highest=F.max("target"),
    )
    output_cols = examples.rows.drop(*features).columns
    n_train, y_min, y_max = (
        examples.metrics[name] for name in ("known", "lowest", "highest")
    )
    if y_min == y_max:
        constant_score = fallback if logistic or not n_train else y_min
        return examples.rows.select(*output_cols, F.lit(constant_score).alias("score"))

    grouped_df = examples.rows.groupBy(*features).agg(
        F.count("target").alias("weight"), F.avg("target").alias("target")
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    hashed_df = hasher.transform(materialize(grouped_df))
    estimator = (LogisticRegression if logistic else LinearRegression)(
        labelCol="target",
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        regParam=RIDGE_ROWS / n_train,
        tol=1e-4,
    )
    model = estimator.fit(
        (_split_by_outcome(hashed_df) if logistic else hashed_df).filter(
            F.col("weight") > 0
        )
    )
    score = model.intercept + _dot_product(
        F.col("features"), model.coefficients.toArray().tolist()
    )
    scores_df = materialize(hashed_df.select(*features, score.alias("score")))
    return lookup(examples.rows, scores_df, list(features)).select(
        *output_cols, "score"
    )


def _split_by_outcome(grouped_df: DataFrame) -> DataFrame:
    """Split each group into weighted rows for labels 1 and 0; `target` is its positive rate."""
    rate, weight = F.col("target"), F.col("weight")
    outcomes = F.stack(
        F.lit(2), F.lit(1.0), weight * rate, F.lit(0.0), weight * (1 - rate)
    )
    return grouped_df.select("features", outcomes.alias("target", "weight"))


def _dot_product(sparse_vector: Column, coefficients: list[float]) -> Column:
    """Compute the dot product with `coefficients` as a native column expression.

    A fitted model references its SparkSession, which cannot be serialized to executors once it has
    observed metrics.
    """
    weights = F.from_json(F.lit(json.dumps(coefficients)), "array<double>")
    vector = F.unwrap_udt(sparse_vector)
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda i, value: weights[i] * value
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def add_id_effect(
    scored_df: DataFrame,
    key: str,
    residual: Column,
    weight: Column,
    prior_weight: float,
) -> DataFrame:
    """Add a per-`key` random effect, estimated from the training residuals, to each `score`.

    Effects shrink toward zero as if each ID also had zero-residual rows weighing `prior_weight`.
    """
    effects_df = (
        scored_df.dropna(subset=[key, "target"])
        .groupBy(key)
        .agg((F.sum(residual) / (F.sum(weight) + prior_weight)).alias("_effect"))
    )
    adjusted_score = F.col("score") + F.zeroifnull("_effect")
    joined_df = lookup_non_null_keys(
        scored_df, effects_df, key, spread_by=scored_df.columns
    )
    return joined_df.withColumn("score", adjusted_score).drop("_effect")


def bucketize(col: Column, width: int, max_value: int) -> Column:
    """Return the fixed-width bucket index as a string, or null outside [0, `max_value`]."""
    return F.when(col.between(0, max_value), F.floor(col / width).cast("string"))
