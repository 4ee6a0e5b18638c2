"""Count similar trips within one dense block of :mod:`tripyard.operators.proximity`.

Probes and stops are each bisected along their widest axis, as in a k-d tree, until the cells are
small. Stop cells fully within range of a probe cell are counted in bulk, and those fully out of
range are pruned. Only boundary cells are compared pairwise.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.functions.buckets import ProximityTolerance
from tripyard.functions.points import EARTH_RADIUS_KM
from tripyard.operators.staging import ENDS

CELL_SIZE = 64

# Margin for rounding error at the range boundary, as a fraction of the distance tolerance.
_MARGIN = 1e-6


class _Cells:
    """Trips partitioned into cells. Endpoints are 3D points scaled to a distance tolerance of 1."""

    def __init__(
        self, trips: pa.Table, endpoints: np.ndarray, tolerance: ProximityTolerance
    ):
        self.ids = trips["stop"].to_numpy()
        self.times = trips["time"].to_numpy()
        self.ends = endpoints
        self.members = _bisect_points(
            np.column_stack([*endpoints, self.times / tolerance.micros])
        )
        order = np.concatenate(self.members)
        sizes = list(map(len, self.members))
        starts = np.cumsum([0, *sizes[:-1]])
        sorted_points = endpoints[:, order]
        low, high = (
            ufunc.reduceat(sorted_points, starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        self.centres = (low + high) / 2
        distances = np.linalg.norm(
            sorted_points - np.repeat(self.centres, sizes, axis=1), axis=2
        )
        self.radii = np.maximum.reduceat(distances, starts, axis=1)
        self.earliest = np.minimum.reduceat(self.times[order], starts)
        self.latest = np.maximum.reduceat(self.times[order], starts)

    def time_extremes(self, cell: np.ndarray) -> np.ndarray:
        """Return a cell's two earliest and two latest trips, breaking ties by the smaller id.

        For a probe before or after the entire cell, these include its nearest match even if the
        probe is itself one of them.
        """
        orders = (
            np.lexsort((self.ids[cell], sign * self.times[cell])) for sign in (1, -1)
        )
        return cell[np.concatenate([np.resize(order, 2) for order in orders])]


def match_block(block: pa.Table, tolerance: ProximityTolerance) -> pa.Table:
    """For each probe (``weight`` 0), count trips at other stops in range and find the nearest."""
    probe_rows = block.filter(pc.field("weight") == 0)
    stop_rows = block.filter(pc.field("weight") > 0).sort_by("stop")
    matches = np.zeros((3, len(probe_rows)), np.int64)
    if len(probe_rows) and len(stop_rows):
        points = [_to_cartesian(table, tolerance) for table in (probe_rows, stop_rows)]
        # Move the origin to a nearby point to preserve the precision of squared distances.
        probes, stops = (
            _Cells(table, endpoints - points[1][:, :1], tolerance)
            for table, endpoints in zip((probe_rows, stop_rows), points)
        )
        matches = _match_cells(
            probes, stops, stop_rows["weight"].to_numpy(), tolerance.micros
        )
    columns = dict(
        zip(("stop", "trips", "gap", "other_stop"), (probe_rows["stop"], *matches))
    )
    return pa.table(columns).filter(matches[0] > 0)


def _match_cells(
    probes: _Cells, stops: _Cells, weights: np.ndarray, tolerance_micros: int
) -> np.ndarray:
    trip_counts, nearest_gaps, nearest_ids = matches = np.zeros(
        (3, len(probes.ids)), np.int64
    )
    cell_weights = np.array([weights[cell].sum() for cell in stops.members])
    extremes = np.array([stops.time_extremes(cell) for cell in stops.members])
    # The dot product of a probe vector and a stop vector is their squared distance.
    probe_vectors = _with_squared_norms(-2 * probes.ends, 1 / 4)
    stop_vectors = _with_squared_norms(stops.ends, 1)
    stop_vectors = np.ascontiguousarray(stop_vectors[:, :, [0, 1, 2, 4, 3]])

    for cell_index, rows in enumerate(probes.members):
        contained_cells, boundary_cells, endpoints_to_check = _find_cells_in_range(
            probes, cell_index, stops, tolerance_micros
        )
        boundary_members = [stops.members[cell] for cell in boundary_cells]
        candidates = np.concatenate(
            [*boundary_members, extremes[contained_cells].ravel()]
        )
        if not len(candidates):
            continue
        counts = np.where(
            np.arange(len(candidates)) < sum(map(len, boundary_members)),
            weights[candidates],
            0.0,
        )
        id_order = np.argsort(candidates)
        candidates = candidates[id_order]
        counts = counts[id_order]

        # If all probes have the same timestamp, they share a single row of time gaps.
        time_rows = (
            rows[:1]
            if probes.earliest[cell_index] == probes.latest[cell_index]
            else rows
        )
        time_gaps = np.abs(probes.times[time_rows, None] - stops.times[candidates])
        excluded = np.broadcast_to(
            time_gaps > tolerance_micros, (len(rows), len(candidates))
        ).copy()
        for end in endpoints_to_check:
            excluded |= (
                probe_vectors[end, rows] @ stop_vectors[end].take(candidates, axis=0).T
                > 1
            )
        trip_counts[rows] = (
            cell_weights[contained_cells].sum() + counts.sum() - excluded @ counts
        )
        excluded |= probes.ids[rows, None] == stops.ids[candidates]
        nearest = candidates[_argmin_gap(time_gaps, excluded, tolerance_micros)]
        nearest_gaps[rows], nearest_ids[rows] = (
            np.abs(probes.times[rows] - stops.times[nearest]),
            stops.ids[nearest],
        )

    self_indices = np.searchsorted(stops.ids, probes.ids) % len(stops.ids)
    trip_counts -= weights[self_indices] * (stops.ids[self_indices] == probes.ids)
    return matches


def _argmin_gap(
    time_gaps: np.ndarray, excluded: np.ndarray, tolerance_micros: int
) -> np.ndarray:
    """Return, for each row, the first non-excluded column with the smallest time gap."""
    if len(time_gaps) > 1:
        return (time_gaps + excluded * (tolerance_micros + 1)).argmin(axis=1)
    gap_order = np.argsort(time_gaps[0], kind="stable")
    return gap_order[excluded.take(gap_order, axis=1).argmin(axis=1)]


def _find_cells_in_range(
    probes: _Cells, cell_index: int, stops: _Cells, tolerance_micros: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a probe cell's stop cells to count in bulk, boundary cells and endpoints to check."""
    distances = np.linalg.norm(stops.centres - probes.centres[:, [cell_index]], axis=2)
    combined_radii = stops.radii + probes.radii[:, [cell_index]] + _MARGIN
    earliest = probes.earliest[cell_index]
    latest = probes.latest[cell_index]
    min_gap = np.maximum(stops.earliest - latest, earliest - stops.latest)
    max_gap = np.maximum(stops.latest - earliest, latest - stops.earliest)
    overlaps = (distances - combined_radii <= 1).all(axis=0) & (
        min_gap <= tolerance_micros
    )
    within_distance = distances + combined_radii <= 1
    contained = (
        within_distance.all(axis=0) & (max_gap <= tolerance_micros) & (min_gap >= 0)
    )
    boundary_cells = np.flatnonzero(overlaps & ~contained)
    return (
        np.flatnonzero(contained),
        boundary_cells,
        np.flatnonzero(~within_distance[:, boundary_cells].all(axis=1)),
    )


def _to_cartesian(trips: pa.Table, tolerance: ProximityTolerance) -> np.ndarray:
    """Return scaled points of shape (endpoints, trips, 3). Chord length grows with arc length."""
    lon, lat = (
        np.radians([trips[f"{end}_{axis}"].to_numpy() for end in ENDS])
        for axis in ("lon", "lat")
    )
    unit_vectors = np.dstack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return unit_vectors / (2 * math.sin(tolerance.km / EARTH_RADIUS_KM / 2))


def _with_squared_norms(endpoints: np.ndarray, factor: float) -> np.ndarray:
    squared_norms = factor * (endpoints**2).sum(axis=2, keepdims=True)
    return np.concatenate(
        [endpoints, squared_norms, np.ones_like(squared_norms)], axis=2
    )


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    axes = np.ascontiguousarray(points.T)
    cells, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= CELL_SIZE:
            cells.append(rows)
        else:
            values = axes.take(rows, axis=1)
            mid = len(rows) // 2
            rows = rows[np.argpartition(values[np.ptp(values, axis=1).argmax()], mid)]
            stack += [rows[:mid], rows[mid:]]
    return cells
