"""Helpers for column references and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def as_double(col: Column | str) -> Column:
    """Cast `col`, a Column or column name, to double."""
    return as_column(col).cast("double")


def quoted(name: str) -> str:
    """Quote an identifier with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name
