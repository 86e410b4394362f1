"""Estimate each device's geometric median: the point minimizing total planar distance, in degrees, to its fixes.

Most devices are solved after a single shuffle that co-locates their fixes. The fixes of a very large device are
never collected in one task: they are aggregated into grid cells, and the result is verified against all fixes.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import geo
from beaconlake.operators import groups
from beaconlake.operators.timeline import IS_SPLIT, Timeline
from beaconlake.sources.scratch import materialize, materialize_with_metrics

# Each ellipsoid iteration shrinks the bound on the optimality gap by 12%; 80 iterations leave under 0.01%.
_ELLIPSOID_ITERATIONS = 80

# A large device converges once its optimality gap is within the relative tolerance plus the absolute tolerance per fix.
_RELATIVE_TOLERANCE = 0.0008
_ABSOLUTE_TOLERANCE_DEGREES = 5e-7
_NUM_SECTORS = 256

_SOLUTION_SCHEMA = "device_id string, fix_count bigint, latitude double, longitude double, cost double, guess_cost double"


def estimate_home_positions(fixes: DataFrame) -> DataFrame:
    """Return each device's fix count and a point whose total distance to its fixes is within 0.1% of the minimum."""
    timeline = Timeline.of(
        fixes.select("device_id", "id", "latitude", "longitude"), ["device_id"], ["id"]
    )
    unsplit_fixes = timeline.where(~F.col(IS_SPLIT)).rows
    unit_weight_fixes = unsplit_fixes.withColumns(
        {"fix_count": F.lit(1).cast("bigint"), "guess_cost": F.lit(0.0)}
    )
    homes = _solve_geometric_medians(unit_weight_fixes).drop("cost", "guess_cost")
    if timeline.cuts is not None:
        homes = homes.unionByName(
            _solve_by_cells(timeline.where(F.col(IS_SPLIT)).rows.drop("id"))
        )
    return homes.select(
        "device_id",
        "fix_count",
        F.col("latitude").alias("home_latitude"),
        F.col("longitude").alias("home_longitude"),
    )


def _solve_by_cells(fixes: DataFrame) -> DataFrame:
    """Iteratively refine each device's median estimate, starting from the mean, until it is within tolerance.

    Replacing a cell's fixes with their centroid cannot increase the cost of any point, so the minimum cost over the
    cells is a lower bound. Each pass compares the tightest bound so far with the exact cost of the latest estimate,
    and uses the cells' weighted geometric median as the next estimate. Each fix is assigned to the polar grid around
    its nearest estimate, which bounds the number of cells per estimate. Near any estimate the cells closely
    approximate the exact cost, so a rejected estimate is far from all earlier ones, which guarantees termination.
    The search state has one row per large device, and the timeline bounds the number of such devices.
    """

    def compute_distance_and_cell(estimate: Column, index: Column) -> Column:
        north, east = (
            F.col(name) - estimate[name] for name in ("latitude", "longitude")
        )
        cell = F.struct(index, *_polar_cell(north, east))
        return F.struct(F.hypot(north, east).alias("distance"), cell.alias("cell"))

    fixes = materialize(fixes, "large-devices")
    means = materialize(
        fixes.groupBy("device_id").agg(*_centroid_aggregates()), "means"
    )
    search_state = means.select(
        "device_id",
        F.array(geo.row_position()).alias("guesses"),
        F.lit(0.0).alias("bound"),
    )
    is_converged = (
        F.col("guess_cost")
        <= F.col("bound") * (1 + _RELATIVE_TOLERANCE)
        + F.col("fix_count") * _ABSOLUTE_TOLERANCE_DEGREES
    )
    homes = []
    while True:
        with_offsets = fixes.join(F.broadcast(search_state), "device_id").withColumn(
            "offsets", F.transform("guesses", compute_distance_and_cell)
        )
        cells = with_offsets.groupBy("device_id", F.array_min("offsets")["cell"])
        centroids = cells.agg(
            *_centroid_aggregates(),
            F.sum(F.col("offsets")[0]["distance"]).alias("guess_cost")
        )
        solutions = (
            _solve_geometric_medians(centroids)
            .join(search_state, "device_id")
            .withColumn("bound", F.greatest("bound", "cost"))
        )
        solutions, metrics = materialize_with_metrics(
            solutions, "homes", open=F.count_if(~is_converged)
        )
        homes.append(
            solutions.where(is_converged).select(
                "device_id", "fix_count", F.inline(F.slice("guesses", 1, 1))
            )
        )
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, homes)
        estimates = F.array_prepend("guesses", geo.row_position()).alias("guesses")
        search_state = solutions.where(~is_converged).select(
            "device_id", estimates, "bound"
        )


def _centroid_aggregates() -> list[Column]:
    return [
        F.count("*").alias("fix_count"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    ]


def _polar_cell(north: Column, east: Column) -> list[Column]:
    """Return the log-polar ring and sector indices. Cells grow with distance, which bounds the total cell count."""
    sector_angle = 2 * math.pi / _NUM_SECTORS
    ring = F.floor(
        F.log(F.hypot(north, east) + _ABSOLUTE_TOLERANCE_DEGREES) / (2 * sector_angle)
    )
    return [ring, F.floor(F.atan2(north, east) / sector_angle)]


def _solve_geometric_medians(points: DataFrame) -> DataFrame:
    weighted_points = points.select(
        "device_id", "fix_count", "latitude", "longitude", "guess_cost"
    )
    return groups.map_groups(
        weighted_points,
        ["device_id"],
        ["latitude", "longitude"],
        _ellipsoid_method,
        _SOLUTION_SCHEMA,
    )


def _ellipsoid_method(points: pa.Table, starts: np.ndarray) -> pa.Table:
    """Find each device's geometric median by repeatedly bisecting a bounding ellipse using the cost gradient.

    Unlike Weiszfeld's algorithm, this takes a fixed number of iterations even when the median coincides with a fix.
    The initial ellipse is centred on the mean, as the median is no farther from it than the fixes are on average.
    """
    group_sizes = groups.sizes(starts, points.num_rows)
    weights = points["fix_count"].to_numpy()
    coords = points["longitude"].to_numpy() + 1j * points["latitude"].to_numpy()
    fix_counts = np.add.reduceat(weights, starts)

    def compute_cost_and_gradient(centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.repeat(centre, group_sizes) - coords
        distances = np.abs(offsets)
        inverse_distance_weights = np.divide(
            weights, distances, out=np.zeros(len(coords)), where=distances > 1e-150
        )
        return np.add.reduceat(weights * distances, starts), np.add.reduceat(
            offsets * inverse_distance_weights, starts
        )

    best = centre = np.add.reduceat(weights * coords, starts) / fix_counts
    min_cost, gradient = compute_cost_and_gradient(centre)
    axes = np.array([[1], [1j]]) * min_cost / fix_counts
    for _ in range(_ELLIPSOID_ITERATIONS):
        projected_gradient = (axes * gradient.conj()).real
        angle = np.arctan2(projected_gradient[1], projected_gradient[0])
        ascent_axis = np.cos(angle) * axes[0] + np.sin(angle) * axes[1]
        conjugate_axis = np.cos(angle) * axes[1] - np.sin(angle) * axes[0]
        centre, axes = centre - ascent_axis / 3, np.array(
            [ascent_axis * 2 / 3, conjugate_axis * 2 / math.sqrt(3)]
        )
        cost, gradient = compute_cost_and_gradient(centre)
        best = np.where(cost < min_cost, centre, best)
        min_cost = np.minimum(cost, min_cost)

    guess_cost = np.add.reduceat(points["guess_cost"].to_numpy(), starts)
    columns = [
        points["device_id"].take(starts),
        fix_counts,
        best.imag.copy(),
        best.real.copy(),
        min_cost,
        guess_cost,
    ]
    return pa.table(
        columns,
        ["device_id", "fix_count", "latitude", "longitude", "cost", "guess_cost"],
    )
