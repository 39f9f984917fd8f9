"""Sessionize treatments per patient. Late-arriving treatments can extend or merge sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.functions.money import decimals_to_double, sum_or_zero
from wardlake.operators.cleaning import standardize_labels
from wardlake.operators.joins import lookup
from wardlake.operators.merge import append_new_keys, get_partition_months, replace_keys
from wardlake.operators.sessions import assign_session_numbers
from wardlake.parallel import run_concurrently
from wardlake.plans.cleaned import filter_completed
from wardlake.plans.specs import TREATMENT_RULES
from wardlake.scratch import Snapshot, materialize, snapshot
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse
from wardlake.streaming.job import StreamJob
from wardlake.streaming.replay import replay_dataset

SESSION_GAP = timedelta(hours=1)
# Sessions longer than this go in a dedicated partition. Any other session that a treatment can
# affect ends in that treatment's month or an adjacent month.
LONG_SESSION, LONG_SESSIONS = timedelta(days=7), 0
PATIENT_DAY_KEY = ["patient_id", "day"]
TREATMENT_COLUMNS = ["treatment_id", "patient_id", "performed_at", "charge"]


def session_table(warehouse: Warehouse) -> Table:
    """Return the gold table of sessions, partitioned by session end month."""
    return warehouse.table("gold", "treatment_sessions", partition=MONTH_COLUMN)


def _time_bounds(start_column: str, end_column: str) -> tuple[Column, Column]:
    return F.min(start_column).alias("first_at"), F.max(end_column).alias("last_at")


def sessionize(treatments: DataFrame) -> DataFrame:
    """Group deduplicated treatments into sessions. A gap of exactly `SESSION_GAP` continues a session."""
    charge = F.col("charge")
    window = F.window("performed_at", f"{SESSION_GAP.total_seconds():.0f} seconds")
    partials_df = treatments.groupBy("patient_id", window).agg(
        *_time_bounds("performed_at", "performed_at"),
        F.count("*").alias("treatments"),
        F.sum(F.when(charge > 0, charge)).alias("charges"),
    )
    return (
        assign_session_numbers(
            partials_df, "patient_id", "first_at", "last_at", SESSION_GAP
        )
        .groupBy("patient_id", "session_no")
        .agg(
            *_time_bounds("first_at", "last_at"),
            F.sum("treatments").alias("treatments"),
            sum_or_zero("charges").alias("charges"),
        )
        .drop("session_no")
    )


def _explode_by_day(
    ranges_df: DataFrame, padding: timedelta = timedelta(0)
) -> DataFrame:
    """Explode each time range, extended by `padding` on both sides, into one row per `day`."""
    bounds = F.col("first_at") - padding, F.col("last_at") + padding
    return ranges_df.withColumn(
        "day", F.explode(F.sequence(*[bound.cast("date") for bound in bounds]))
    )


def _find_adjacent_sessions(target_table: Table, ranges_df: DataFrame) -> DataFrame:
    """Return the stored sessions within `SESSION_GAP` of a patient's daily time range in `ranges_df`."""
    search_bounds = (
        F.col("first_at") - SESSION_GAP,
        F.col("last_at") + SESSION_GAP + LONG_SESSION,
    )
    candidates_df = target_table.read_partitions(
        [LONG_SESSIONS, *get_partition_months(ranges_df, *search_bounds)]
    )
    bounds_df = ranges_df.withColumnsRenamed(
        {"first_at": "earliest", "last_at": "latest"}
    )
    adjacent_df = lookup(
        _explode_by_day(candidates_df, SESSION_GAP), bounds_df, PATIENT_DAY_KEY, "inner"
    ).filter(
        (F.col("last_at") + SESSION_GAP >= F.col("earliest"))
        & (F.col("first_at") - SESSION_GAP <= F.col("latest"))
    )
    return adjacent_df.select("patient_id", "first_at", "last_at").distinct()


def _find_recompute_ranges(
    batch_df: DataFrame, target_table: Table
) -> tuple[Snapshot, DataFrame | None]:
    """Return the time ranges to recompute per patient and day, and the stored sessions they cover."""
    day = F.col("performed_at").cast("date").alias("day")
    ranges_df = batch_df.groupBy("patient_id", day).agg(
        *_time_bounds("performed_at", "performed_at")
    )
    stale_df = (
        materialize(_find_adjacent_sessions(target_table, ranges_df))
        if target_table.exists()
        else None
    )
    if stale_df is not None:
        combined_df = ranges_df.unionByName(_explode_by_day(stale_df))
        ranges_df = combined_df.groupBy(*PATIENT_DAY_KEY).agg(
            *_time_bounds("first_at", "last_at")
        )
    return snapshot(ranges_df, months=F.collect_set(year_month("day"))), stale_df


def maintain_sessions(treatments: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that incrementally updates the session table, including open sessions.

    Each micro-batch recomputes only the time ranges covered by its treatments and their adjacent
    sessions, and reads only those month partitions. Sessions are rebuilt from the stored treatments,
    so duplicates are counted once.
    """
    target_table = session_table(warehouse)
    treatments_table = warehouse.table(
        "silver", "streamed_treatments", partition=MONTH_COLUMN
    )

    def update_sessions(batch_df: DataFrame, _: int) -> None:
        with_month_df = batch_df.withColumn(MONTH_COLUMN, year_month("performed_at"))
        _, (ranges, stale_df) = run_concurrently(
            warehouse.spark,
            lambda: append_new_keys(treatments_table, with_month_df, "treatment_id"),
            lambda: _find_recompute_ranges(batch_df, target_table),
        )
        candidates_df = treatments_table.read_partitions(ranges.metrics["months"])
        with_day_df = candidates_df.withColumn(
            "day", F.col("performed_at").cast("date")
        )
        in_range_df = lookup(with_day_df, ranges.rows, PATIENT_DAY_KEY, "inner").filter(
            F.col("performed_at").between(F.col("first_at"), F.col("last_at"))
        )
        is_long = F.col("last_at") > F.col("first_at") + LONG_SESSION
        partition = F.when(is_long, LONG_SESSIONS).otherwise(year_month("last_at"))
        sessions_df = materialize(
            sessionize(in_range_df).withColumn(MONTH_COLUMN, partition)
        )
        replace_keys(target_table, sessions_df, ["patient_id", "first_at"], stale_df)

    rules = TREATMENT_RULES.needing_only("status")
    completed_df = filter_completed(
        standardize_labels(treatments, rules), "patient_id", "performed_at"
    )
    checkpoint = warehouse.checkpoint("treatment_sessions")
    return StreamJob(
        completed_df.select(*TREATMENT_COLUMNS), update_sessions, checkpoint
    )


def stream_treatment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the treatments and sessionize them per patient, splitting on gaps over one hour."""
    columns = [*TREATMENT_COLUMNS, "status"]
    warehouse = replay_dataset(
        spark, data_dir, "treatments", maintain_sessions, columns
    )
    return decimals_to_double(session_table(warehouse).read().drop(MONTH_COLUMN))
