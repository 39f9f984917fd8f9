"""Pipeline audit log with one row per run and one row per completed step."""

import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.lineage import BATCH_TIMESTAMP_FORMAT, utc_now
from wardlake.plans.specs import FeedSpec
from wardlake.sources.datasets import SCHEMAS, from_records
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Placeholder error value for successful runs, since the log contains no nulls.
NO_ERROR = "None"
STEP_SCHEMA = """
    run_id string, layer string, step string, row_count bigint, secs double, reused boolean"""


@dataclass(frozen=True)
class Step:
    """A completed table build. `reused` is true if an earlier attempt already wrote the table."""

    layer: str
    step: str
    row_count: int
    secs: float
    reused: bool


class RunLog:
    """Collects a run's steps and appends them, with a summary, to the log tables when it ends."""

    def __init__(self, warehouse: Warehouse, spec: FeedSpec):
        self._project = spec.project
        self._started = utc_now()
        # The random suffix avoids ID collisions between runs that start in the same second.
        self.run_id = f"{self._started:{BATCH_TIMESTAMP_FORMAT}}_{uuid.uuid4().hex[:8]}"
        self.steps: dict[str, Step] = {}
        self.runs_table = warehouse.table("gold", spec.log_table)
        self.steps_table = warehouse.table("gold", f"{spec.log_table}_steps")

    def record(self, step: Step) -> None:
        """Record a completed step."""
        self.steps[step.step] = step
        log.info(
            "Run %s, %s: %d rows in %.1f s",
            self.run_id,
            step.step,
            step.row_count,
            step.secs,
        )

    def close(self, error: BaseException | None = None) -> None:
        """Append the run summary and its steps to the log tables.

        Incomplete layers are logged with 0 rows. The gold row count is that of `daily_trends`.
        """
        row_counts = {name: step.row_count for name, step in self.steps.items()}
        bronze_count = row_counts.get("bronze", 0)
        silver_count = row_counts.get("silver", 0)
        ended = utc_now()
        summary = {
            "run_id": self.run_id,
            "project": self._project,
            "started": self._started.isoformat(" ", "microseconds"),
            "ended": ended.isoformat(" ", "microseconds"),
            "secs": int((ended - self._started).total_seconds()),
            "bronze": bronze_count,
            "silver": silver_count,
            "gold": row_counts["daily_trends"] if error is None else 0,
            "dropped": bronze_count - silver_count,
            "status": "success" if error is None else "failed",
            "error": NO_ERROR if error is None else str(error) or type(error).__name__,
        }
        spark = self.runs_table.spark
        self.runs_table.append(from_records(spark, [summary], SCHEMAS["run_logs"]))
        if self.steps:
            step_records = [
                {"run_id": self.run_id, **asdict(step)} for step in self.steps.values()
            ]
            self.steps_table.append(from_records(spark, step_records, STEP_SCHEMA))

    def stored_summary(self) -> DataFrame:
        """Read this run's summary row from the runs table."""
        return self.runs_table.read().filter(F.col("run_id") == self.run_id)

    def stored_steps(self) -> DataFrame:
        """Read this run's rows from the steps table."""
        return self.steps_table.read().filter(F.col("run_id") == self.run_id)
