"""Apply a random-walk Kalman filter to each device's full history, in parallel even within a single device.

With the state in homogeneous coordinates (variance, 1, latitude, longitude), each filter step is a 4x4 transition
matrix. Matrix multiplication is associative, so each slice of a large device is first reduced to a single matrix.
These matrices give the initial state of every slice, and all slices are then filtered independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.layers.fixes import leg_seconds, build_legs
from beaconlake.operators import groups
from beaconlake.operators.timeline import IS_SPLIT, SLICE, Timeline

# Measurement variance of a fix. Process noise adds 1 to the estimate's variance per elapsed second.
FIX_VARIANCE = 25.0

_STATE_COLUMNS = ("estimate_variance", "smooth_latitude", "smooth_longitude")
_STATE_SCHEMA = ", ".join(f"{name} double" for name in _STATE_COLUMNS)
_SCALE_INDEX = 1


def smooth(fixes: DataFrame) -> DataFrame:
    """Return the estimated position and its variance after each fix. Later fixes never change earlier estimates."""
    timeline = build_legs(fixes).transform(
        lambda df: df.withColumn("elapsed", leg_seconds()).drop("previous")
    )
    if timeline.cuts is not None:
        # Safe to broadcast: there is one small row per slice boundary, and the timeline limits their number.
        initial_states = F.broadcast(_compute_slice_initial_states(timeline))
        timeline = timeline.transform(
            lambda df: df.join(initial_states, ["device_id", SLICE], "left")
        )
    smoothed = timeline.map_slices(
        _apply_kalman_filter, f"id bigint, device_id string, {_STATE_SCHEMA}"
    )
    return smoothed.select(
        "id", "device_id", "smooth_latitude", "smooth_longitude", "estimate_variance"
    )


def _compute_slice_initial_states(timeline: Timeline) -> DataFrame:
    key_schema = f"device_id string, {SLICE} int"
    slices = timeline.where(F.col(IS_SPLIT)).map_slices(
        _compose_slice_transitions, f"{key_schema}, step array<double>"
    )
    return groups.map_groups(
        slices,
        ["device_id"],
        [SLICE],
        _propagate_slice_states,
        f"{key_schema}, {_STATE_SCHEMA}",
    )


def _compose_slice_transitions(fixes: pa.Table, starts: np.ndarray) -> pa.Table:
    """Compose each slice's transitions into a single matrix."""
    composed = [
        _prefix_products(transitions)[-1].ravel()
        for transitions in np.split(_steps(fixes), starts[1:])
    ]
    return (
        fixes.select(["device_id", SLICE])
        .take(starts)
        .append_column("step", pa.array(composed))
    )


def _propagate_slice_states(slices: pa.Table, _starts: np.ndarray) -> pa.Table:
    """Return each slice's final state as the initial state of the next slice."""
    transitions = np.stack(slices["step"].to_numpy()).reshape(-1, 4, 4)
    return pa.table(
        {
            "device_id": slices["device_id"],
            SLICE: slices[SLICE].to_numpy() + 1,
            **_compute_states(transitions),
        }
    )


def _apply_kalman_filter(fixes: pa.Table, starts: np.ndarray) -> pa.Table:
    transitions = _steps(fixes)
    resume_indices = starts[fixes[SLICE].to_numpy()[starts] > 0]
    if len(resume_indices):
        transitions[resume_indices] = transitions[
            resume_indices
        ] @ _build_reset_matrices(
            *(fixes[name].to_numpy()[resume_indices] for name in _STATE_COLUMNS)
        )
    return pa.table(
        {
            "id": fixes["id"],
            "device_id": fixes["device_id"],
            **_compute_states(transitions),
        }
    )


def _steps(fixes: pa.Table) -> np.ndarray:
    """Build each fix's transition matrix. With P = variance + elapsed and measurement variance R, the scale becomes
    P + R, the variance P * R and each coordinate P * fix + R * estimate. A device's first fix resets the state.
    """
    elapsed, latitude, longitude = (
        fixes[name].to_numpy() for name in ("elapsed", "latitude", "longitude")
    )
    resets = _build_reset_matrices(
        np.full(len(elapsed), FIX_VARIANCE), latitude, longitude
    )
    transitions = resets * elapsed[:, None, None] + np.diag(
        [0, FIX_VARIANCE, FIX_VARIANCE, FIX_VARIANCE]
    )
    transitions[:, :, 0] = resets[:, :, _SCALE_INDEX]
    return np.where(np.isnan(elapsed)[:, None, None], resets, transitions)


def _build_reset_matrices(
    variance: np.ndarray, latitude: np.ndarray, longitude: np.ndarray
) -> np.ndarray:
    """Build matrices that map any state to the given state, so that one prefix product can span multiple devices."""
    resets = np.zeros((len(variance), 4, 4))
    resets[:, :, _SCALE_INDEX] = np.column_stack(
        [variance, np.ones(len(variance)), latitude, longitude]
    )
    return resets


def _compute_states(transitions: np.ndarray) -> dict[str, np.ndarray]:
    """Return the state after each transition. The first transition must be a reset."""
    variance, scale, latitude, longitude = _prefix_products(transitions)[
        :, :, _SCALE_INDEX
    ].T
    return dict(
        zip(
            _STATE_COLUMNS,
            (variance / scale, latitude / scale, longitude / scale),
            strict=True,
        )
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products with a pairwise prefix scan: twice the work of a loop, but vectorized."""
    if len(matrices) == 1:
        return matrices
    products = matrices.copy()
    products[1::2] = _prefix_products(
        _normalize_matrices(matrices[1::2] @ matrices[:-1:2])
    )
    products[2::2] = _normalize_matrices(matrices[2::2] @ products[1:-1:2])
    return products


def _normalize_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices[:, _SCALE_INDEX, _SCALE_INDEX, None, None]
