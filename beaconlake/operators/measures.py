"""Aggregates whose partial results can be merged, across slices of a key or batches of a stream."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A per-row expression, its aggregate function, and the equivalent function for merging two partial results."""

    value: Column
    fold: Callable[[Column], Column]
    fold_pair: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def total(value: Column) -> Measure:
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those that meet ``condition``."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def least(value: Column) -> Measure:
    return Measure(value, F.min, F.least)


def greatest(value: Column) -> Measure:
    return Measure(value, F.max, F.greatest)


def bit_or(value: Column) -> Measure:
    """Compute the bitwise OR of ``value`` across rows."""
    return Measure(
        value,
        F.bit_or,
        lambda left, right: F.coalesce(left.bitwiseOR(right), left, right),
    )


def only(value: Column, condition: Column) -> Measure:
    """Select ``value`` from the single row that meets ``condition``."""
    return greatest(F.when(condition, value))


def summarize(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Aggregate to one row per group, with a column per measure."""
    return df.groupBy(*keys).agg(
        *(m.fold(m.value).alias(name) for name, m in measures.items())
    )


def merge(partials_df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Merge partial aggregates into the result ``summarize`` would return for their combined input rows."""
    return partials_df.groupBy(*keys).agg(
        *(m.fold(F.col(name)).alias(name) for name, m in measures.items())
    )
