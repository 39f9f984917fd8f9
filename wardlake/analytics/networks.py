"""Graph analytics on doctors: the supervision hierarchy and the referral network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import Total
from wardlake.operators.graph import page_rank, subtree_totals
from wardlake.operators.ordered import LastBefore, scan_groups
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed


def team_totals(doctors: DataFrame, visits: DataFrame) -> DataFrame:
    """Roll up team size, completed visits and revenue over each doctor and all their reports."""
    agg_exprs = {"team_visits": F.count("*")} | Total.of("bill_amount")._asdict()
    doctor_totals = (
        filter_completed(visits)
        .groupBy("doctor_id")
        .agg(*[agg_exprs[name].alias(name) for name in agg_exprs])
    )
    nodes = doctors.join(doctor_totals, "doctor_id", "left").select(
        F.col("doctor_id").alias("node"),
        F.col("supervisor_id").alias("parent"),
        F.lit(1).cast("bigint").alias("team_size"),
        *[F.zeroifnull(name).alias(name) for name in agg_exprs],
    )
    return subtree_totals(nodes, ["team_size", *agg_exprs]).select(
        F.col("node").alias("doctor_id"),
        "team_size",
        "team_visits",
        Total(F.col("exact"), F.col("huge")).value().alias("team_revenue"),
    )


def build_handover_edges(visits: DataFrame) -> DataFrame:
    """Build edges weighted by how often a patient saw doctor `target` next after doctor `source`."""
    order_columns = ["visit_date", "appointment_id"]
    completed_visits = filter_completed(visits, "patient_id", "visit_date").select(
        "patient_id", "doctor_id", *order_columns
    )
    return (
        scan_groups(
            completed_visits,
            ["patient_id"],
            order_columns,
            source=LastBefore(F.col("doctor_id")),
        )
        .filter(F.col("source") != F.col("doctor_id"))
        .groupBy("source", F.col("doctor_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def referral_scores(
    visits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each doctor's PageRank in the patient handover graph. Scores sum to 1."""
    column_mapping = {
        "node": "doctor_id",
        "weight_in": "handed_in",
        "weight_out": "handed_out",
    }
    return page_rank(
        build_handover_edges(visits), iterations, damping
    ).withColumnsRenamed(column_mapping)


def supervisor_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total visits and revenue of each doctor and everyone who reports to them.

    Indirect reports are included at any depth and counted once, even if the hierarchy has cycles.
    """
    return team_totals(
        cleaned.doctors(spark, data_dir), cleaned.visits(spark, data_dir)
    )


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by how often they receive referrals from other highly ranked doctors.

    Referrals are not recorded, so consecutive visits to different doctors are used as a proxy.
    """
    return referral_scores(cleaned.visits(spark, data_dir))
