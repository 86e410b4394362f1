"""Helpers for handling columns with arbitrary names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNHASHABLE_TYPES = ("map<", "variant")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in ``df`` or ``other_dfs`` (case-insensitive)."""
    existing_names = {
        name.lower() for frame in (df, *other_dfs) for name in frame.columns
    }
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those that contain maps or variants to strings so that Spark can hash them."""
    return [
        (
            named(name).cast("string")
            if any(marker in dtype for marker in _UNHASHABLE_TYPES)
            else named(name)
        )
        for name, dtype in df.dtypes
    ]
