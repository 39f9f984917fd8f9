"""Pipeline run reliability metrics for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.ordered import SumBefore, exact_percentiles, scan_groups
from wardlake.sources.datasets import read_dataset


def _find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return the longest streak of consecutive failures per project.

    Failures with the same number of preceding successful runs belong to the same streak.
    """
    counts_by_start = runs.groupBy("project", "started").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("failed")
    )
    return (
        scan_groups(
            counts_by_start, ["project"], ["started"], streak=SumBefore(F.col("good"))
        )
        .groupBy("project", "streak")
        .agg(F.sum("failed").alias("failed"))
        .groupBy("project")
        .agg(F.max("failed").alias("longest_failure_streak"))
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Summarize failures, failure streaks, run duration and dropped rows per project.

    When runs share a start time, failed runs are ordered before successful ones.
    """
    succeeded = F.col("good")
    runs = run_log.withColumn("good", F.col("status") == "success")
    totals = runs.groupBy("project").agg(
        F.count("*").alias("runs"),
        F.count_if(~succeeded).alias("failed_runs"),
        F.count_if(~succeeded & F.col("error").startswith("Quality FAILED")).alias(
            "gate_failures"
        ),
        (~F.max(F.struct("started", succeeded))["good"]).alias("last_run_failed"),
        F.try_divide(
            F.sum(F.when(succeeded, F.col("dropped"))),
            F.sum(F.when(succeeded, F.col("bronze"))),
        ).alias("dropped_share"),
    )
    durations = exact_percentiles(
        runs.filter(succeeded), ["project"], "secs", median_secs=0.5
    )
    return (
        totals.join(_find_failure_streaks(runs), "project")
        .join(durations, "project", "left")
        .select(
            "project",
            "runs",
            "failed_runs",
            "gate_failures",
            "longest_failure_streak",
            "last_run_failed",
            F.col("median_secs").cast("double"),
            "dropped_share",
        )
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, run duration and dropped rows per site from the run log."""
    return summarize_runs(read_dataset(spark, data_dir, "run_logs"))
