"""Declarative data quality checks. All checks on a table are evaluated in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = {
    "model": "string",
    "column_name": "string",
    "test_name": "string",
    "rows_tested": "bigint",
    "failures": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class Check:
    """A column-level check. ``offends`` maps the column to a predicate that is true for failing rows."""

    test_name: str
    column_name: str
    offends: Callable[[Column], Column]


def not_null(column_name: str) -> Check:
    return Check("not_null", column_name, lambda column: column.isNull())


def accepted_values(column_name: str, values: Sequence[object]) -> Check:
    """Check that the column contains only ``values``. Nulls pass; add ``not_null`` to reject them."""
    return Check(
        "accepted_values", column_name, lambda column: ~column.isin(list(values))
    )


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one report row per check, whether it passes or fails."""

    def build_result(check: Check) -> Column:
        failures = F.count_if(check.offends(F.col(check.column_name)))
        values = (
            F.lit(model),
            F.lit(check.column_name),
            F.lit(check.test_name),
            F.count("*"),
            failures,
            failures == 0,
        )
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(REPORT_COLUMNS, values, strict=True)
            )
        )

    return df.agg(F.array(*map(build_result, checks)).alias("outcomes")).select(
        F.inline("outcomes")
    )
