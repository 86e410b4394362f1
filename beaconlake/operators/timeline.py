"""Ordered per-key window operations that distribute skewed keys across tasks.

A window partitioned by device sorts all of a device's rows in one task, and an id shared by many units can
account for a third of the table. A ``Timeline`` range-partitions such keys into consecutive *slices*. Boundary
rows are sampled by hash, so slices are balanced regardless of how rows are distributed in time. Windows run per
slice, and the small amount of state that crosses a boundary is propagated separately. Results are exact and
match those of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beaconlake import settings
from beaconlake.operators import groups, measures
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.operators.joins import estimate_row_bytes
from beaconlake.operators.measures import Measure, Measures

SLICE = "_slice"
IS_SPLIT = "_is_split"
_BOUNDARIES = "_cuts"
_CONSTANT_KEY = "_only_key"

# Beyond this many boundaries, slices grow instead. This limits everything that is collected or broadcast here.
_MAX_BOUNDARIES = 500_000
# A key with fewer boundaries than this is small enough not to need splitting.
_MIN_BOUNDARIES = 4


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within their ``keys``. Keys must be non-null, and the order must have no ties."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_fields: tuple[str, ...]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Split ``df`` into slices. This scans it once, so materialize an input that is expensive or may change."""
        if not keys:
            # Always 0, but not a literal, which would turn the joins below into nested loop joins.
            df, keys = df.withColumn(_CONSTANT_KEY, F.hash(*order_by) % 1), [
                _CONSTANT_KEY
            ]
        fields = (
            *order_by,
            *(name for name in df.columns if name not in (*keys, *order_by)),
        )
        boundaries_df, max_per_key = _select_slice_boundaries(
            df, keys, order_by, fields
        )
        if boundaries_df is None:
            sliced_df = df.withColumns({SLICE: F.lit(0), IS_SPLIT: F.lit(False)})
        else:
            sort_keys = F.transform(
                _BOUNDARIES,
                lambda boundary: F.struct(
                    *(boundary[name].alias(name) for name in order_by)
                ),
            )
            joined_df = df.join(
                F.broadcast(boundaries_df.withColumn(_BOUNDARIES, sort_keys)),
                list(keys),
                "left",
            )
            sliced_df = _assign_slices(joined_df, F.struct(*order_by), max_per_key)
        return cls(sliced_df, tuple(keys), tuple(order_by), fields, boundaries_df)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any added columns but excluding the internal slicing columns."""
        return self.sliced.drop(SLICE, IS_SPLIT, _CONSTANT_KEY)

    @property
    def window(self) -> WindowSpec:
        """The ordered window, partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a row-wise transformation, which must preserve the key, slice and ordering columns."""
        return replace(self, sliced=func(self.sliced))

    def where(self, condition: Column) -> "Timeline":
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return self.transform(lambda df: df.withColumns(columns))

    def with_previous(self) -> "Timeline":
        """Add ``previous``, a struct of the preceding row with the same key. Call this before ``where``.

        A boundary is the last row of its slice, so it supplies ``previous`` for the first row of the next slice.
        """
        # Lag each field separately: lagging a struct would build it before the shuffle and shuffle every value twice.
        lagged = F.struct(
            *(F.lag(name).over(self.window).alias(name) for name in self.row_fields)
        )
        df = self.sliced.withColumn(
            "previous", F.when(F.lag(SLICE).over(self.window).isNotNull(), lagged)
        )
        if self.cuts is not None:
            boundaries_df = self.cuts.select(
                *self.keys, F.posexplode(_BOUNDARIES).alias(SLICE, "_cut")
            )
            df = df.join(
                F.broadcast(boundaries_df.withColumn(SLICE, F.col(SLICE) + 1)),
                [*self.keys, SLICE],
                "left",
            )
            df = optimizer_barrier(
                df.withColumn("previous", F.coalesce("previous", "_cut")).drop("_cut")
            )
        return replace(self, sliced=df)

    def with_preceding(self, **aggregates: Measure) -> "Timeline":
        """Add each measure over all of the key's earlier rows; null where there are none."""
        return self._with_running(aggregates, F.asc)

    def with_following(self, **aggregates: Measure) -> "Timeline":
        """Add each measure over all of the key's later rows; null where there are none."""
        return self._with_running(aggregates, F.desc)

    def _with_running(
        self, aggregates: Measures, direction: Callable[[str], Column]
    ) -> "Timeline":
        def build_preceding_window(
            partition_cols: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = [*self.keys, SLICE]
        preceding_rows = build_preceding_window(slice_keys, self.order)
        df = self.sliced.withColumns(
            {
                name: m.fold(m.value).over(preceding_rows)
                for name, m in aggregates.items()
            }
        )
        if self.cuts is None:
            return replace(self, sliced=df)

        preceding_slices = build_preceding_window(self.keys, [SLICE])
        carry = F.struct(
            *(
                m.fold(F.col(name)).over(preceding_slices).alias(name)
                for name, m in aggregates.items()
            )
        )
        partials_df = measures.summarize(
            self.sliced.where(IS_SPLIT), slice_keys, aggregates
        )
        joined_df = df.join(
            F.broadcast(partials_df.select(*slice_keys, carry.alias("_carry"))),
            slice_keys,
            "left",
        )
        merged_cols = {
            name: m.fold_pair(F.col("_carry")[name], F.col(name))
            for name, m in aggregates.items()
        }
        return replace(self, sliced=joined_df.withColumns(merged_cols).drop("_carry"))

    def runs(
        self, starts: Column, having: Column | None = None, **aggregates: Measure
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into one row of keys and measures, filtered by ``having``.

        ``starts`` marks the first row of a run.
        """
        having = F.lit(True) if having is None else having
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        numbered_df = self.sliced.withColumn(
            "_run", F.count_if(starts).over(running_window)
        )
        partials_df = measures.summarize(
            numbered_df, [*self.keys, SLICE, "_run"], aggregates
        )
        if self.cuts is None:
            return partials_df.where(having).select(*self.keys, *aggregates)

        # Run 0 of a slice continues the last run before it. Only run 0 and the last run of each slice go to a
        # shared partition per key (_lane = -1); all other runs are complete and stay partitioned by slice.
        run_id = F.col("_run")
        is_boundary_run = (run_id == 0) | (
            run_id == F.max(run_id).over(Window.partitionBy(*self.keys, SLICE))
        )
        partitioned_df = partials_df.withColumn(
            "_lane", F.when(is_boundary_run, -1).otherwise(F.col(SLICE))
        )
        candidates_df = partitioned_df.where((F.col("_lane") == -1) | having)
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(SLICE, run_id)
        renumbered_df = candidates_df.withColumn(
            "_whole_run", F.count_if(run_id > 0).over(merge_window)
        )
        merged_df = measures.merge(
            renumbered_df, [*self.keys, "_lane", "_whole_run"], aggregates
        )
        return merged_df.where(having).select(*self.keys, *aggregates)

    def map_slices(self, kernel: groups.Kernel, schema: StructType | str) -> DataFrame:
        """Apply an array kernel to complete, sorted slices; see ``groups.map_groups``."""
        return groups.map_groups(
            self.sliced, [*self.keys, SLICE], self.order, kernel, schema
        )


def _select_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fields: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each skewed key's sorted boundary rows and the maximum count per key, or (None, 0) if none is skewed."""
    row_hash = F.xxhash64(*keys, *order_by)
    sampled_df = (
        df.where(row_hash % settings.SLICE_ROWS.of(df) == 0)
        .orderBy(row_hash)
        .limit(_MAX_BOUNDARIES)
    )
    sized_df = sampled_df.withColumn(
        "_bytes", F.sum(estimate_row_bytes(df)).over(Window.orderBy(row_hash))
    )
    sample = (
        sized_df.where(F.col("_bytes") <= settings.BOUNDARY_BYTES.of(df))
        .drop("_bytes")
        .toArrow()
    )
    max_per_key = (
        pc.max(
            sample.group_by(list(keys)).aggregate([([], "count_all")])["count_all"]
        ).as_py()
        or 0
    )
    if max_per_key < _MIN_BOUNDARIES:
        return None, 0
    grouped = df.sparkSession.createDataFrame(sample, df.schema).groupBy(*keys)
    boundaries_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(_BOUNDARIES)
    )
    return boundaries_df.where(F.size(_BOUNDARIES) >= _MIN_BOUNDARIES), max_per_key


def _assign_slices(
    df: DataFrame, sort_key: Column, max_boundaries_per_key: int
) -> DataFrame:
    """Assign each row a slice by counting the boundaries before it with a binary search.

    The search is unrolled to stay in whole-stage codegen, where a row only references its key's boundaries.
    Outside the join's codegen stage, each row would hold a full copy of them.
    """
    df = df.withColumns({SLICE: F.lit(0), IS_SPLIT: F.col(_BOUNDARIES).isNotNull()})
    for bit in reversed(range(max_boundaries_per_key.bit_length())):
        candidate = F.col(SLICE) + (1 << bit)
        df = df.withColumn(
            SLICE,
            F.when(F.get(_BOUNDARIES, candidate - 1) < sort_key, candidate).otherwise(
                F.col(SLICE)
            ),
        )
    # The explode is an optimizer barrier: Catalyst can't trace a column through a generator. It would otherwise
    # inline the search steps into every filter and join on the slice, and each step triples the expression size.
    return df.drop(_BOUNDARIES).withColumn(SLICE, F.explode(F.array(SLICE)))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int
) -> DataFrame:
    """Add consecutive global row numbers, starting at ``first``, in ascending order of ``order_by``."""
    counted_df = (
        Timeline.of(df, [], order_by)
        .with_preceding(**{output_col: measures.count()})
        .rows
    )
    return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + first)
