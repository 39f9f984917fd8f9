"""Case-insensitive column resolution, matching Spark's behavior."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(LookupError):
    """Raised when the input is missing columns required by a rule or a declared schema."""

    def __init__(self, names: Iterable[str]):
        super().__init__(f"Missing columns: {', '.join(sorted(set(names)))}")


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to its data type."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def resolve_columns(
    df: DataFrame, names: Iterable[str], optional: Iterable[str] = ()
) -> list[str]:
    """Return the names present in `df`, raising if a missing column is not `optional`."""
    names, dtypes, optional_names = (
        list(names),
        get_column_types(df),
        {name.lower() for name in optional},
    )
    if missing := [
        name for name in names if name.lower() not in dtypes.keys() | optional_names
    ]:
        raise MissingColumnsError(missing)
    return [name for name in names if name.lower() in dtypes]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
