"""Cleaning rules for each dataset and pipeline configuration for each feed."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from wardlake.operators.cleaning import CleaningRules
from wardlake.operators.quality import (
    RULE_KINDS,
    QualityGate,
    Unique,
    NoNulls,
    NotEmpty,
    Positive,
    Rule,
    ValidRows,
    ValidValues,
)
from wardlake.sources.datasets import OPTIONAL_MESSAGE_COLUMNS
from wardlake.sources.warehouse import Warehouse

# Valid statuses for a cleaned visit or treatment.
KNOWN_STATUSES = ("completed", "cancelled", "no_show")


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for running one feed through the bronze, silver and gold layers.

    Attributes:
        project: The name under which runs are logged.
        source: The `_source` value of bronze rows.
        dataset: The raw dataset to read.
        table: The name of the bronze and silver tables.
        rules: The cleaning rules to apply.
        entity, category: The grouping columns of the two KPI tables.
        amount, rating, status: The names of the corresponding columns. A feed without a rating or
            status column lists it as optional in its `rules`.
        statuses: The statuses that the silver gate accepts.
        counted_status: The status of the rows included in gold aggregates.
        bronze_checks, silver_checks: Rules that replace a gate's default checks.
        reject_limit: If set, invalid rows are quarantined, and the bronze gate fails when their
            fraction of the input exceeds this threshold.
        enforce_gates: Whether a failed gate stops the run or is only reported.
        gold_prefix: The prefix that distinguishes this feed's gold tables from other feeds'.
        log_table: The run log table, either a table name in gold or a qualified `database.table`.
    """

    project: str
    source: str
    dataset: str
    table: str
    rules: CleaningRules
    entity: str
    category: str
    amount: str
    rating: str = "rating"
    status: str = "status"
    statuses: tuple[str, ...] = KNOWN_STATUSES
    counted_status: str = "completed"
    bronze_checks: tuple[Rule, ...] = ()
    silver_checks: tuple[Rule, ...] = ()
    reject_limit: float | None = None
    enforce_gates: bool = True
    gold_prefix: str = ""
    log_table: str = "pipeline_logs"

    def __post_init__(self):
        if self.rules.time_column is None:
            raise ValueError(
                f"Feed {self.project} needs a time_column for its daily figures"
            )

    @property
    def bronze_gate(self) -> QualityGate:
        """The bronze quality gate. By default, it requires non-empty input and non-null keys."""
        checks = self.bronze_checks or (NotEmpty(), NoNulls(self.rules.key))
        if self.reject_limit is not None:
            checks += (ValidRows(self.rules, tolerance=self.reject_limit),)
        return QualityGate("bronze", checks, self.enforce_gates, self.rules.optional)

    @property
    def silver_gate(self) -> QualityGate:
        """The silver quality gate.

        By default, it requires non-empty input, unique non-null keys, positive amounts and
        known statuses.
        """
        default_checks = (
            NotEmpty(),
            NoNulls(self.rules.key),
            Positive(self.amount),
            Unique(self.rules.key),
            ValidValues(self.status, self.statuses),
        )
        checks = self.silver_checks or default_checks
        return QualityGate("silver", checks, self.enforce_gates, self.rules.optional)

    def reporting_only(self) -> "FeedSpec":
        """Return a copy of this spec whose gates report failures without stopping the run."""
        return replace(self, enforce_gates=False)


def apply_config(
    config: Mapping[str, Any], spec: FeedSpec, warehouse: Warehouse
) -> tuple[FeedSpec, Warehouse]:
    """Apply a parsed TOML or JSON config whose keys are `FeedSpec` attributes or `databases`.

    A config with `rules` defines a new feed; otherwise it overrides attributes of `spec`.
    Each check specifies a rule name and its attributes: `{rule = "no_nulls", column = "id"}`.
    """
    options = _lists_to_tuples(config)
    warehouse = replace(
        warehouse, databases=options.pop("databases", warehouse.databases)
    )
    for checks_key in options.keys() & {"bronze_checks", "silver_checks"}:
        checks = map(_lists_to_tuples, options[checks_key])
        options[checks_key] = tuple(
            RULE_KINDS[check.pop("rule")](**check) for check in checks
        )
    if "rules" not in options:
        return replace(spec, **options), warehouse
    options["rules"] = CleaningRules(**_lists_to_tuples(options["rules"]))
    return FeedSpec(**options), warehouse


def _lists_to_tuples(config: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in config.items()
    }


APPOINTMENT_RULES = CleaningRules(
    key="appointment_id",
    version_order=("received_at", "ingest_seq"),
    types={
        "bill_amount": "double",
        "rating": "double",
        "age": "int",
        "wait_time_mins": "int",
        "visit_date": "timestamp_ntz",
    },
    required=("appointment_id", "doctor_id"),
    positive=("bill_amount",),
    fill={"rating": 4.0, "tip_amount": 0.0},
    title_case=("department", "city"),
    lower_case=("status", "gender"),
    time_column="visit_date",
    age_column="age",
    optional=OPTIONAL_MESSAGE_COLUMNS,
)

PATIENT_RULES = CleaningRules(
    key="patient_id",
    version_order=("updated_at",),
    types={"birth_date": "date"},
    required=("patient_id",),
    title_case=("full_name", "city", "insurer"),
    lower_case=("gender", "email"),
    upper_case=("insurance_no",),
)

DOCTOR_RULES = CleaningRules(
    key="doctor_id",
    required=("doctor_id",),
    title_case=("full_name", "department", "city"),
)

ADMISSION_RULES = CleaningRules(
    key="admission_id",
    required=("admission_id", "patient_id"),
    title_case=("department",),
    lower_case=("admission_type",),
    upper_case=("diagnosis_code",),
)

BILLING_RULES = CleaningRules(
    key="bill_id",
    required=("bill_id", "patient_id"),
    title_case=("department", "payer"),
)

TREATMENT_RULES = CleaningRules(
    key="treatment_id",
    required=("treatment_id", "patient_id"),
    title_case=("treatment_name",),
    lower_case=("status",),
)

DATASET_RULES = {
    "raw_appointments": APPOINTMENT_RULES,
    "patients": PATIENT_RULES,
    "doctors": DOCTOR_RULES,
    "admissions": ADMISSION_RULES,
    "billing": BILLING_RULES,
    "treatments": TREATMENT_RULES,
}

APPOINTMENT_FEED = FeedSpec(
    project="appointments",
    source="hospital_app",
    dataset="raw_appointments",
    table="appointments",
    rules=APPOINTMENT_RULES,
    entity="doctor_id",
    category="department",
    amount="bill_amount",
)

TREATMENT_FEED = FeedSpec(
    project="treatments",
    source="hospital_app",
    dataset="treatments",
    table="charged_treatments",
    rules=replace(
        TREATMENT_RULES,
        required=("treatment_id", "doctor_id"),
        positive=("charge",),
        time_column="performed_at",
        optional=("rating",),
    ),
    entity="doctor_id",
    category="treatment_name",
    amount="charge",
    enforce_gates=False,
    gold_prefix="treatment_",
)
