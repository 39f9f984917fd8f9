"""End-to-end medallion pipeline (bronze, silver, gold) with quality gates and run logging."""

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import exact_sum, sum_or_zero
from wardlake.operators.joins import union_by_name
from wardlake.operators.quality import QualityGateError
from wardlake.parallel import run_concurrently
from wardlake.plans.bronze import bronze_table, store_bronze
from wardlake.plans.gold import GOLD_TABLES, gold_table, store_gold
from wardlake.plans.run_log import RunLog, Step
from wardlake.plans.silver import check_required_columns, silver_table, store_silver
from wardlake.plans.specs import APPOINTMENT_FEED, TREATMENT_FEED, FeedSpec
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

Source = DataFrame | Callable[[], DataFrame]
OUTCOME_COLUMNS = ("bronze", "silver", "gold", "dropped", "status", "error")


class RunStopped(Exception):
    """Raised to stop a run once its `stop_after` table is complete."""


class MedallionRun:
    """A single attempt to process an input batch through all layers.

    Each layer is built from the persisted upstream layer and published only after its quality
    gate passes, so a bad batch never overwrites a valid table.

    Args:
        delivery: An identifier for the input batch. A retry with the same identifier and spec
            reuses completed tables, even if the previous process was killed. If omitted, all
            tables are rebuilt.
        stop_after: The table after which to stop the run, used to test recovery.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: FeedSpec = APPOINTMENT_FEED,
        delivery: str | None = None,
        stop_after: str | None = None,
    ):
        self._warehouse = warehouse
        self._spec = spec
        self._tag = None if delivery is None else repr((delivery, spec))
        self._stop_after = stop_after
        self._resuming = delivery is not None
        self.log = RunLog(warehouse, spec)

    def execute(self, source: Source) -> None:
        """Run the pipeline, append the result to the run log, and re-raise any exception.

        If `source` is a callable, errors raised while opening the input are logged as well.
        """
        try:
            self._build_layers(source)
        except (Exception, KeyboardInterrupt) as exc:
            try:
                self.log.close(exc)
            except Exception:
                log.exception("Run %s failed and could not be logged", self.log.run_id)
            raise
        self.log.close()

    def attempt(self, source: Source) -> bool:
        """Like `execute`, but return False if a quality gate fails. Other exceptions propagate."""
        try:
            self.execute(source)
        except QualityGateError as exc:
            log.error("Run %s stopped: %s %s", self.log.run_id, exc, exc.violations)
            return False
        return True

    def _build_layers(self, source: Source) -> None:
        warehouse, spec = self._warehouse, self._spec
        bronze = bronze_table(warehouse, spec)
        silver = silver_table(warehouse, spec)

        def build_bronze() -> int:
            raw_df = source if isinstance(source, DataFrame) else source()
            check_required_columns(raw_df, spec)
            spec.bronze_gate.check(raw_df)
            return store_bronze(raw_df, spec, warehouse)

        def build_silver() -> int:
            return store_silver(bronze.read(), spec, warehouse).stored_rows

        def run_gold_step(name: str) -> None:
            table = gold_table(warehouse, spec, name)
            build = partial(store_gold, name, silver.read(), spec, warehouse)
            self._step("gold", name, table, build)

        self._resuming = self._step("bronze", "bronze", bronze, build_bronze).reused
        self._resuming = self._step("silver", "silver", silver, build_silver).reused
        if self._stop_after:
            for name in GOLD_TABLES:
                run_gold_step(name)
        else:
            run_concurrently(
                warehouse.spark, *[partial(run_gold_step, name) for name in GOLD_TABLES]
            )

    def _step(
        self, layer: str, name: str, table: Table, build: Callable[[], int]
    ) -> Step:
        """Build a table, unless it and all upstream layers were already built from this batch."""
        start_time = time.monotonic()
        reused = self._resuming and table.is_marked(self._tag)
        row_count = table.read().count() if reused else build()
        if self._tag is not None:
            table.mark(self._tag)
        step = Step(layer, name, row_count, time.monotonic() - start_time, reused)
        self.log.record(step)
        if name == self._stop_after:
            raise RunStopped(f"Stopped after {name}")
        return step


def process_deliveries(
    batches: Iterable[DataFrame], spec: FeedSpec, warehouse: Warehouse
) -> DataFrame:
    """Process full-load batches in order, continuing after quality gate failures.

    Returns each run's log row plus `gold_visits`, the daily table's record total after that run.
    """
    daily = gold_table(warehouse, spec, "daily_trends")
    results = []
    for run_no, batch_df in enumerate(batches, start=1):
        run = MedallionRun(warehouse, spec)
        run.attempt(batch_df)
        published_count = 0
        if daily.exists():
            (published_count,) = daily.read().agg(sum_or_zero("daily_records")).first()
        results.append(
            run.log.stored_summary().select(
                F.lit(run_no).alias("run_no"),
                *OUTCOME_COLUMNS,
                F.lit(published_count).cast("bigint").alias("gold_visits"),
            )
        )
    return union_by_name(results)


def summarize_layers(warehouse: Warehouse, spec: FeedSpec) -> DataFrame:
    """Return control totals (row count, record count and revenue) for the feed's five tables."""

    def summarize(
        name: str, table: Table, records: Column, revenue: Column | str
    ) -> DataFrame:
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            records.alias("records"),
            F.when(F.count(revenue) > 0, exact_sum(revenue)).alias("revenue"),
        )

    def summarize_gold(name: str, records: str, revenue: str) -> DataFrame:
        return summarize(
            name, gold_table(warehouse, spec, name), sum_or_zero(records), revenue
        )

    key_count = F.count_distinct(spec.rules.key)
    return union_by_name(
        [
            summarize(
                "bronze",
                bronze_table(warehouse, spec),
                key_count,
                F.lit(None).cast("double"),
            ),
            summarize("silver", silver_table(warehouse, spec), key_count, spec.amount),
            summarize_gold("entity_kpis", "total_records", "total_revenue"),
            summarize_gold("category_kpis", "total_records", "total_revenue"),
            summarize_gold("daily_trends", "daily_records", "daily_revenue"),
        ]
    )


def medallion_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the appointment feed through all layers and return its row in the run log.

    If the warehouse has no run log, it is first seeded from the `run_logs` dataset. Quality gate
    failures are reported in the returned row; use `MedallionRun.execute` to raise them instead.
    """
    run = MedallionRun(warehouse or Warehouse.temporary(spark))
    if not run.log.runs_table.exists():
        run.log.runs_table.append(read_dataset(spark, data_dir, "run_logs"))
    run.attempt(partial(read_dataset, spark, data_dir, APPOINTMENT_FEED.dataset))
    return run.log.stored_summary().select("run_id", "secs", *OUTCOME_COLUMNS)


def run_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the appointment feed with report-only quality gates and return each table's row count."""
    spec = APPOINTMENT_FEED.reporting_only()
    run = MedallionRun(warehouse or Warehouse.temporary(spark), spec)
    run.execute(partial(read_dataset, spark, data_dir, spec.dataset))
    return run.log.stored_steps().select("layer", "step", "row_count")


def configured_treatment_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the treatment feed through the same pipeline and return its doctor KPIs."""
    warehouse = warehouse or Warehouse.temporary(spark)
    source = partial(read_dataset, spark, data_dir, TREATMENT_FEED.dataset)
    MedallionRun(warehouse, TREATMENT_FEED).execute(source)
    return gold_table(warehouse, TREATMENT_FEED, "entity_kpis").read()


def medallion_restart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test recovery: stop after the first gold table, resume the run, and return control totals."""
    warehouse = warehouse or Warehouse.temporary(spark)
    spec = APPOINTMENT_FEED.reporting_only()
    source = partial(read_dataset, spark, data_dir, spec.dataset)
    batch_id = f"drill-{uuid.uuid4().hex}"
    with suppress(RunStopped):
        MedallionRun(warehouse, spec, batch_id, stop_after="entity_kpis").execute(
            source
        )
    MedallionRun(warehouse, spec, batch_id).execute(source)
    return summarize_layers(warehouse, spec)
