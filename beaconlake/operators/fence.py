"""An optimizer barrier that prevents expensive projections from being re-evaluated or fused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NONDETERMINISTIC_TRUE = "exists(array(spark_partition_id()), task -> task >= 0)"


def optimizer_barrier(df: DataFrame) -> DataFrame:
    """Force the last projection of ``df`` to be evaluated once per row, as a separate step.

    Otherwise, predicate pushdown inlines the projection into downstream filters, re-parsing a message for every
    field tested. Whole-stage codegen also fuses consecutive projections into one method, which the JVM won't
    JIT-compile once it exceeds 8 kB. The always-true predicate is nondeterministic, which blocks pushdown, and
    uses a lambda, which blocks fusion. Column pruning still applies, and filters placed before the barrier are
    still pushed down to the scan.
    """
    return (
        df.withColumn("_fence", F.expr(_NONDETERMINISTIC_TRUE))
        .where("_fence")
        .drop("_fence")
    )
