"""Small synthetic test datasets covering the edge cases that the schemas allow.

Values are sampled from short lists so that ties, boundary values and nulls are common. Keys are
skewed: one appointment, one doctor and one patient each account for about a third of the rows.
The tables also include duplicate rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources.csv_exports import EXPORT_COLUMNS
from wardlake.sources.datasets import SCHEMAS

BLANK_VALUES = ["", " ", None]
DEPARTMENTS = [
    " eye CARE ",
    "Eye Care",
    "eye  care",
    "EYE CARE\t",
    "o'neil-b",
    "ÉVR ñu",
    *BLANK_VALUES,
]
TOWNS = ["želume", " ŽELUME", "north isk", "", None]
STATUSES = ["completed"] * 5 + [" Completed ", "CANCELLED", "no_show", "No_Show ", None]
MALFORMED_STATUSES = ["completed\t", "no show", ""]
INSURERS = ["self-pay", " SELF-PAY ", "Dol Cover", "", None]
EQUIVALENT_AMOUNTS = ["10", "10.00", " 10 ", "1e1"]
AMOUNTS = [
    *EQUIVALENT_AMOUNTS,
    "+.5",
    "0.005",
    "0.001",
    "42.735",
    "35.965",
    "\t7.",
    "999.99",
]
INVALID_AMOUNTS = [
    "0",
    "-0.0",
    "-3",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "1,250.00",
    "",
    None,
]
RATINGS = [
    "1",
    "4.0",
    "4.5",
    " 5 ",
    "2.345",
    "0",
    "-1.005",
    "10",
    "NaN",
    "4/5",
    "",
    None,
    None,
]
INTEGER_STRINGS = [
    "0",
    "+17",
    "18",
    " 59 ",
    "60",
    "-1",
    "2147483647",
    "2147483648",
    "34.0",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01T10:00:00",
    "2025-3-01 10:00:00",
    " 2025-03-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-03-01 10:00:00.5",
    "2025-03-01",
    "0000-00-00 00:00:00",
    "",
    None,
]
OUTLIER_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1969-12-31 23:50:00",
    "1500-06-01 12:00:00",
]
DECIMAL_AMOUNTS = [
    Decimal(text) for text in ("10.00", "10.00", "0.50", "42.74", "0.00", "-10.00")
] + [None]
# The second date is a daylight saving transition: 02:30 does not exist in New York.
DAY_OFFSETS = (-9, 0, 1, 7, 14, 21, 28, 30, 35, 61, 240, 297)
DAYS = [datetime(2025, 3, 9) + timedelta(offset) for offset in DAY_OFFSETS]
BIRTH_DATES = ["1980-02-29", "1981-02-29", " 1980-01-01", "1980-1-1", None]
SECOND_OFFSETS = [
    0,
    0,
    1,
    899,
    900,
    3600,
    7201,
    9000,
    21599,
    21600,
    43200,
    61200,
    75599,
    75600,
    86399,
]


class EdgeCaseGenerator:
    """Generates rows for all datasets from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def identifier(self, upper_bound: int) -> int | None:
        sample = self.random.random()
        return (
            1
            if sample < 0.33
            else None if sample < 0.38 else self.random.randrange(-2, upper_bound)
        )

    def moment(self) -> datetime:
        return self.pick(DAYS) + timedelta(seconds=self.pick(SECOND_OFFSETS))

    def fine_moment(self) -> datetime | None:
        timestamp = self.moment() + timedelta(microseconds=self.pick([0, 0, 0, 1, -1]))
        return timestamp if self.random.random() < 0.93 else None

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        all_rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 5)
        )
        self.random.shuffle(all_rows)
        return all_rows

    def message(self, number: int) -> dict:
        use_bad_timestamp = self.random.random() < 0.12
        return {
            "appointment_id": self.identifier(700) or 0,
            "doctor_id": self.identifier(30),
            "patient_id": self.identifier(40),
            "department": self.pick(DEPARTMENTS),
            "city": self.pick(TOWNS),
            "status": self.pick(STATUSES),
            "gender": self.pick(["F", " f", "female", "", None]),
            "age": self.pick(INTEGER_STRINGS),
            "bill_amount": self.pick(
                AMOUNTS if self.random.random() < 0.85 else INVALID_AMOUNTS
            ),
            "rating": self.pick(RATINGS),
            "wait_time_mins": self.pick(INTEGER_STRINGS),
            "visit_date": (
                self.pick(INVALID_TIMESTAMPS + OUTLIER_TIMESTAMPS)
                if use_bad_timestamp
                else str(self.moment())
            ),
            "tip_amount": self.pick([None, None, 0.0, 2.5, float("nan")]),
            "notes": self.pick([None, None, "", "  ", 'a,"b"\nc', "🩺" * 40]),
            "received_at": self.moment(),
            "ingest_seq": number,
        }

    def raw_appointments(self) -> list[dict]:
        rows = [self.message(ingest_seq) for ingest_seq in range(900)]
        resent_rows = [
            row | {"ingest_seq": 1000 + row["ingest_seq"]} for row in rows[:40]
        ]
        return self.with_repeats(rows + resent_rows)

    def appointment_updates(self, base_rows: list[dict]) -> list[dict]:
        replayed_rows = list(
            {row["ingest_seq"]: row for row in base_rows[:30]}.values()
        )
        rows = replayed_rows + [
            self.message(ingest_seq) for ingest_seq in range(2000, 2300)
        ]
        batch_ids = ["10", "9", "a", "b", "null ids", "odd statuses"]
        rows = [
            row | {"channel": "web", "batch_id": self.pick(batch_ids)} for row in rows
        ]
        invalid_overrides = [
            {"batch_id": "null ids", "appointment_id": None, "doctor_id": None},
            {"batch_id": "nothing valid", "bill_amount": "0"},
            *[
                {
                    "batch_id": "odd statuses",
                    "appointment_id": 900 + index,
                    "status": status,
                }
                | {"doctor_id": 2, "bill_amount": "1"}
                for index, status in enumerate(MALFORMED_STATUSES)
            ],
        ]
        rows += [
            self.message(3000 + index) | override
            for index, override in enumerate(invalid_overrides)
        ]
        return self.with_repeats(rows)

    def export(self, header: list[str], columns: list[str], line_ending: str) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending)
        writer.writerow(header)
        doctor_ids = [
            "7",
            "+7",
            "-7",
            "",
            " 7",
            "7.0",
            "seven",
            str(2**63 - 1),
            str(2**63),
        ]
        notes = ["", " ", 'a,"b"', '"', "back\\slash\\", "#é", "x" * 5000 + ',"']
        for _ in range(25):
            record = self.message(0) | {
                "doctor_id": self.pick(doctor_ids),
                "notes": self.pick(notes),
            }
            record["visit_date"] = self.moment()
            fields = [record.get(name, "12") for name in columns]
            writer.writerow(
                self.pick([fields] * 6 + [fields[:-1], [*fields, ""], header])
            )
            buffer.write(
                self.pick(
                    ["", "", "", line_ending, "  " + line_ending, "\t" + line_ending]
                )
            )
        return buffer.getvalue()

    def appointment_files(self) -> list[dict]:
        columns = list(EXPORT_COLUMNS)
        shuffled_columns = self.random.sample(
            [*columns[:9], "room_no", *columns[10:]], 13
        )
        unnormalized_header = [
            f" {name.replace('_', ', ').title()} (!)" for name in shuffled_columns
        ]
        file_contents = {
            "plain.csv": self.export(columns, columns, "\n"),
            "_hidden 100%+é/a=b.csv": self.export(columns, columns, "\r\n").rstrip(
                "\r\n"
            ),
            "blank first line.csv": " \n" + self.export(columns, columns, "\n"),
            "respelled.csv": self.export(unnormalized_header, shuffled_columns, "\r\n"),
            "twice.csv": self.export(
                ["City", "city ", "", "AGE"], ["city", "age", "x", "age"], "\n"
            ),
            "header only.csv": ",".join(columns),
            "other header only.csv": "a,b\n",
            "empty.csv": "",
        }
        return [
            {"file_name": name, "delivered_at": self.moment(), "csv_text": text}
            for name, text in file_contents.items()
        ]

    def patients(self) -> list[dict]:
        versions = {}
        for _ in range(120):
            key = (self.identifier(35) or 0, self.moment())
            versions[key] = {
                "patient_id": key[0],
                "full_name": self.pick(
                    ["ada ULM", " Ulm, Ada", "A. Ulm", " ", "Solo", None]
                ),
                "birth_date": self.pick(BIRTH_DATES),
                "gender": self.pick(["F ", "", None]),
                "city": self.pick(TOWNS),
                "email": self.pick(
                    [
                        None,
                        " ",
                        f"p{key[0]}@example.org",
                        f" P{key[0] // 3}@Example.org",
                    ]
                ),
                "insurer": self.pick(INSURERS),
                "insurance_no": self.pick(
                    [None, "", f"zq-{key[0]}", "p30@example.org"[: key[0] * 5]]
                ),
                "updated_at": key[1],
            }
        linked_patients = [
            {"patient_id": patient_id, "updated_at": DAYS[0]}
            | {
                "email": f"c{index // 2}@example.org",
                "insurance_no": f"c{(index + 1) // 2}",
            }
            for index, patient_id in enumerate(self.random.sample(range(100, 140), 40))
        ]
        return self.with_repeats([*versions.values(), *linked_patients])

    def parent(self, node_id: int, node_count: int) -> int | None:
        cycle_edges = {3: 3, 4: 5, 5: 6, 6: 4}
        chain_parent = node_id - 1 if node_id > node_count - 20 else None
        return (
            cycle_edges.get(node_id)
            or chain_parent
            or self.pick([None, 9999, self.identifier(node_count)])
        )

    def doctors(self) -> list[dict]:
        return [
            {
                "doctor_id": doctor_id,
                "full_name": self.pick([" bra GOR ", None]),
                "department": self.pick(DEPARTMENTS),
                "city": self.pick(TOWNS),
                "supervisor_id": self.parent(doctor_id, 50),
                "hired_on": self.pick([date(2020, 1, 1), None]),
            }
            for doctor_id in range(50)
        ]

    def admissions(self) -> list[dict]:
        rows = [
            {
                "admission_id": admission_id,
                "patient_id": self.identifier(45),
                "doctor_id": self.identifier(60),
                "department": self.pick(DEPARTMENTS),
                "admission_type": self.pick(["Elective ", "emergency", None]),
                "diagnosis_code": self.pick(["dx-1", " DX-1", "DX-2", "", None]),
                "transfer_from": self.parent(admission_id, 200),
                "admitted_at": self.fine_moment(),
                "discharged_at": self.fine_moment(),
            }
            for admission_id in range(200)
        ]
        zero_length_stay = {
            "diagnosis_code": "DX-0",
            "admitted_at": DAYS[0],
            "discharged_at": DAYS[0],
        }
        return self.with_repeats(
            [*rows, {"admission_id": 500, "patient_id": 1, **zero_length_stay}]
        )

    def billing(self) -> list[dict]:
        rows = [
            {
                "bill_id": bill_id,
                "patient_id": self.identifier(45),
                "appointment_id": self.identifier(750),
                "admission_id": self.identifier(220),
                "department": self.pick(DEPARTMENTS),
                "payer": self.pick(INSURERS),
                "amount": self.pick(DECIMAL_AMOUNTS),
                "billed_at": self.fine_moment(),
                "paid_on": self.pick([None, date(2025, 12, 31), date(2026, 1, 1)]),
            }
            for bill_id in range(600)
        ]
        for row, age_days in zip(rows, (-1, 0, 30, 31, 60, 61, 90, 91), strict=False):
            billed_at = datetime(2025, 12, 31, 23, 59) - timedelta(age_days)
            row.update(amount=Decimal("1.00"), paid_on=None, billed_at=billed_at)
        return self.with_repeats(rows)

    def treatments(self) -> list[dict]:
        names = [
            "knee x-ray",
            " KNEE X-RAY",
            "Éye drops",
            "zinc",
            "a + b",
            "Salve",
            " ",
            None,
        ]
        rows = [
            {
                "treatment_id": treatment_id,
                "patient_id": self.identifier(12),
                "doctor_id": self.identifier(60),
                "appointment_id": self.identifier(750),
                "admission_id": self.identifier(50),
                "treatment_name": self.pick(names),
                "status": self.pick(STATUSES + MALFORMED_STATUSES),
                "charge": self.pick(DECIMAL_AMOUNTS),
                "performed_at": self.fine_moment(),
            }
            for treatment_id in range(600)
        ]
        return self.with_repeats(rows)

    def run_logs(self) -> list[dict]:
        statuses_by_project = {
            "a": ["success", "failed", "Success"],
            "A": ["success"],
            "b": ["failed"],
        }
        rows = []
        for project in self.random.choices(["a", "a", "a", "A", "b"], k=200):
            started_at = str(self.moment())
            rows_read = 0 if project == "A" else self.pick([0, 7, 10])
            rows.append(
                {
                    "run_id": started_at,
                    "project": project,
                    "started": started_at,
                    "ended": started_at,
                }
                | {
                    "secs": self.random.randrange(90),
                    "bronze": rows_read,
                    "silver": 0,
                    "gold": 0,
                }
                | {
                    "dropped": rows_read // 2,
                    "status": self.pick(statuses_by_project[project]),
                }
                | {
                    "error": self.pick(
                        ["None", "Quality FAILED: silver!", "x\nQuality FAILED"]
                    )
                }
            )
        return self.with_repeats(rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every dataset, keyed by dataset name."""
    generator = EdgeCaseGenerator(seed)
    appointments = generator.raw_appointments()
    tables = {
        "raw_appointments": appointments,
        "appointment_updates": generator.appointment_updates(appointments),
    }
    return tables | {
        name: getattr(generator, name)() for name in SCHEMAS if name not in tables
    }


def to_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the dataset's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset]))
    )


def write_datasets(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset to `output_dir` as Parquet. Datasets not in `tables` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
