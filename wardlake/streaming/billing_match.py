"""Match completed visits to their bill lines, regardless of arrival order.

Stream-stream outer joins require watermarks, which drop late rows. Instead, both sides are
persisted in tables, and each micro-batch writes only the matches that involve its own rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.functions.money import decimals_to_double
from wardlake.operators.cleaning import convert_types, standardize_labels
from wardlake.operators.joins import forward_range_join, union_by_name
from wardlake.operators.merge import append_new_keys, get_partition_months, replace_keys
from wardlake.parallel import run_concurrently
from wardlake.plans.cleaned import filter_completed
from wardlake.plans.specs import APPOINTMENT_RULES
from wardlake.scratch import materialize
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse
from wardlake.streaming.job import StreamJob
from wardlake.streaming.replay import Backlog, replay

# Shorter than any month, so a visit's bill lines fall in the same monthly partition or the next.
BILLING_PERIOD = timedelta(days=7)
MESSAGE_COLUMNS = ["ingest_seq", "appointment_id", "visit_date"]
LINE_COLUMNS = ["bill_id", "appointment_id", "billed_at", "amount"]


def match_table(warehouse: Warehouse) -> Table:
    """Return the match table, partitioned by visit month.

    It has one row per message and matching bill line, or one with null bill columns if unmatched.
    """
    return warehouse.table("gold", "visit_bill_matches", partition=MONTH_COLUMN)


def _pairs(messages: DataFrame, bill_lines: DataFrame) -> DataFrame:
    join_inputs = messages.select(*MESSAGE_COLUMNS).distinct(), bill_lines.select(
        *LINE_COLUMNS
    )
    return forward_range_join(
        *join_inputs, "appointment_id", "visit_date", "billed_at", BILLING_PERIOD
    )


def _update_matches(batch: DataFrame, matches: Table, lines_table: Table) -> None:
    """Join new messages to all bill lines and new lines to earlier messages, then upsert."""
    new_messages = batch.dropna(subset="ingest_seq").select(*MESSAGE_COLUMNS).distinct()
    new_lines = batch.dropna(subset="bill_id").select(*LINE_COLUMNS)
    lines_with_month = new_lines.withColumn(MONTH_COLUMN, year_month("billed_at"))
    earliest_visit = F.col("billed_at") - BILLING_PERIOD
    _, line_months, visit_months = run_concurrently(
        matches.spark,
        lambda: append_new_keys(lines_table, lines_with_month, "bill_id"),
        lambda: get_partition_months(
            batch, "visit_date", F.col("visit_date") + BILLING_PERIOD
        ),
        lambda: get_partition_months(batch, "billed_at", earliest_visit),
    )

    new_matches = _pairs(new_messages, lines_table.read_partitions(line_months))
    previously_unbilled = None
    if matches.exists():
        billed_ids = new_lines.select("appointment_id").distinct()
        existing_df = matches.read_partitions(visit_months).join(
            billed_ids, "appointment_id", "left_semi"
        )
        new_matches = new_matches.unionByName(
            _pairs(existing_df, new_lines.distinct())
        ).distinct()
        previously_unbilled = existing_df.filter(F.isnull("bill_id"))
    new_matches = materialize(new_matches)
    matched_keys = new_matches.select("ingest_seq").distinct()
    unbilled = new_messages.join(matched_keys, "ingest_seq", "left_anti")
    upserts = union_by_name([new_matches, unbilled]).withColumn(
        MONTH_COLUMN, year_month("visit_date")
    )
    deletes = (
        None
        if previously_unbilled is None
        else previously_unbilled.join(matched_keys, "ingest_seq", "left_semi")
    )
    replace_keys(matches, upserts, ["ingest_seq", "bill_id"], obsolete=deletes)


def match_bills(
    messages: DataFrame, bill_lines: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build the job that maintains the match table.

    A message is recorded as unbilled until a matching bill line arrives.
    """
    matches = match_table(warehouse)
    lines_table = warehouse.table(
        "silver", "streamed_bill_lines", partition=MONTH_COLUMN
    )
    rules = APPOINTMENT_RULES.needing_only(*MESSAGE_COLUMNS, "status")
    cleaned_messages = standardize_labels(
        convert_types(messages, rules, filtered=["visit_date"]), rules
    )
    combined_stream = union_by_name(
        [
            filter_completed(cleaned_messages, "appointment_id", "visit_date").select(
                *MESSAGE_COLUMNS
            ),
            bill_lines.dropna(subset=["appointment_id", "billed_at"]).select(
                *LINE_COLUMNS
            ),
        ]
    )
    return StreamJob(
        combined_stream,
        lambda batch, _: _update_matches(batch, matches, lines_table),
        warehouse.checkpoint("visit_bill_matches"),
    )


def stream_visit_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay visits and bill lines; return the matches and visits not billed within seven days."""
    warehouse = Warehouse.temporary(spark)
    message_columns = [*MESSAGE_COLUMNS, "status"]
    appointments, billing = run_concurrently(
        spark,
        lambda: Backlog.of_dataset(
            spark, data_dir, "raw_appointments", message_columns
        ),
        lambda: Backlog.of_dataset(spark, data_dir, "billing", LINE_COLUMNS),
    )
    replay(
        match_bills(appointments.stream(), billing.stream(), warehouse),
        appointments,
        billing,
    )
    return decimals_to_double(match_table(warehouse).read()).select(
        "ingest_seq", "bill_id", "appointment_id", "visit_date", "billed_at", "amount"
    )
