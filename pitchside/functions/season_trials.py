"""Monte Carlo simulation of the remaining fixtures for a slice of teams, within a single task.

A slice has one row per team and remaining fixture, or one row with a null fixture for a team that
has none left. Like `pitchside.functions.in_task`, this module is pickled by value for executors.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pitchside.functions.scores import POINTS_FOR_WIN

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps the standard error of an estimated probability at or below 0.005.
NUM_TRIALS = 10_000
_GROUP_KEYS = ("league_id", "season", "group_id")


def slice_extremes(rows: pa.Table) -> pa.Table:
    """Return the slice's max and min points per trial, and the number of teams tied on each."""
    _, signed_points = _simulate_points(rows)
    return _pack_extremes(rows, signed_points, np.ones_like(signed_points))


def merged(slices: pa.Table) -> pa.Table:
    """Merge the per-slice results of `slice_extremes` into a single row for the whole group."""
    return _pack_extremes(slices, *_unpack_extremes(slices))


def place_chances(rows: pa.Table, group: pa.Table) -> pa.Table:
    """Estimate each team's probability of finishing first and last, given the group's extremes.

    Tied teams share the position equally.
    """
    teams, signed_points = _simulate_points(rows)
    maxima, tie_counts = _unpack_extremes(group)
    p_first, p_last = ((signed_points == maxima) / tie_counts).mean(axis=2).T
    keys = {name: pa.repeat(group[name][0], len(teams)) for name in _GROUP_KEYS}
    return pa.table({**keys, "team_id": teams, "p_first": p_first, "p_last": p_last})


def _simulate_points(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the team ids and each team's final points per trial, stacked with their negation."""
    teams, team_indices = np.unique(rows["team_id"].to_numpy(), return_inverse=True)
    points = np.zeros((len(teams), NUM_TRIALS), np.int32)
    points[team_indices] = rows["pts"].to_numpy()[:, None]
    columns = (
        rows.select(["fixture_id", "is_home", "p_draw", "p_home"]).to_pydict().values()
    )
    for team_idx, fixture_id, is_home, p_draw, p_home in zip(team_indices, *columns):
        if fixture_id is not None:
            samples = np.random.default_rng(fixture_id % 2**64).random(NUM_TRIALS)
            is_win = samples < p_home if is_home else samples >= p_home + p_draw
            points[team_idx] += (samples >= p_home) & (samples < p_home + p_draw)
            points[team_idx] += is_win * np.int32(POINTS_FOR_WIN)
    return teams, np.stack([points, -points], axis=1)


def _pack_extremes(
    rows: pa.Table, signed_points: np.ndarray, counts: np.ndarray
) -> pa.Table:
    maxima = signed_points.max(axis=0)
    packed = (
        np.stack([maxima, (counts * (signed_points == maxima)).sum(axis=0)])
        .astype(np.int32)
        .tobytes()
    )
    return rows.select([*_GROUP_KEYS, "slices"])[:1].append_column(
        "extremes", pa.array([packed])
    )


def _unpack_extremes(extremes: pa.Table) -> np.ndarray:
    values = np.frombuffer(b"".join(extremes["extremes"].to_pylist()), np.int32)
    return values.reshape(-1, 2, 2, NUM_TRIALS).swapaxes(0, 1)
