"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job and stored in the `sql` folder of the job's package. The queries
favor clarity over performance; the tests compare job output against them. A query may use the
tables in `cleaned_datasets.sql`, the `SQL_MACROS` (e.g. `${title: department}`) and another job's
query (e.g. `@{total_patients}`).
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

SQL_PACKAGES = ("plans", "audits", "analytics", "streaming")

SQL_MACROS = {
    "title": (
        "array_to_string(list_transform(string_split(lower(trim($1, ' ')), ' '),"
        " lambda word: upper(word[1]) || word[2:]), ' ')"
    ),
    "lower": "lower(trim($1, ' '))",
    "number": (
        r"CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
        " AND isfinite(try_cast($1 AS DOUBLE)) THEN try_cast($1 AS DOUBLE) END"
    ),
    "integer": r"CASE WHEN regexp_full_match($1, '\s*[+-]?\d+\s*') THEN try_cast($1 AS INT) END",
    "date": (
        r"CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') AND $1 >= '0001'"
        " THEN try_cast($1 AS DATE) END"
    ),
    "time": (
        r"CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
        " AND $1 >= '0001' THEN try_cast($1 AS TIMESTAMP) END"
    ),
    "month": "date_trunc('month', $1)::DATE",
    # Divide a decimal total by a count, rounding half up to cents using integer arithmetic.
    "ratio": (
        "(sign($1) * ((floor(abs($1) * 200)::HUGEINT + $2) // nullif(2 * $2, 0)) / 100)::DOUBLE"
    ),
    "tier": (
        "CASE WHEN $1 <= 3 THEN 'Gold' WHEN $1 <= 10 THEN 'Silver' WHEN $1 > 10 THEN 'Bronze' END"
    ),
    "trend": "CASE WHEN $1 > $2 THEN 'Up' WHEN $1 < $2 THEN 'Down' ELSE 'Same' END",
}


def _expand_macro(use: re.Match) -> str:
    args = use[2].split(";")
    return re.sub(
        r"\$(\d)", lambda match: args[int(match[1]) - 1].strip(), SQL_MACROS[use[1]]
    )


def build_standalone_sql(query: str) -> str:
    """Expand a query so that it depends only on views named after the raw datasets."""
    shared_ctes = (
        files("wardlake.plans")
        .joinpath("sql", "cleaned_datasets.sql")
        .read_text("utf-8")
    )
    query = re.sub(r"@\{(\w+)\}", lambda use: f"({_read_job_sql(use[1])})", query)
    return re.sub(
        r"\$\{(\w+):([^}]*)\}", _expand_macro, f"{shared_ctes}SELECT * FROM (\n{query})"
    )


def _find_sql_files() -> dict[str, Traversable]:
    folders = [files(f"wardlake.{package}").joinpath("sql") for package in SQL_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        for file in folder.iterdir()
    }


def _read_job_sql(job_name: str) -> str:
    return _find_sql_files()[job_name].read_text("utf-8")


def has_sql_definition(job_name: str) -> bool:
    """Return whether the job has a reference query.

    Estimates and models have none because they have no fixed expected result.
    """
    return job_name in _find_sql_files()


def get_sql_definition(job_name: str) -> str:
    """Return the standalone reference query for a job."""
    return build_standalone_sql(_read_job_sql(job_name))
