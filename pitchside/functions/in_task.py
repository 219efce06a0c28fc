"""Arrow UDFs for calculations that Spark's built-ins cannot express, one bounded group at a time.

Callers must ensure that each group fits in a single task (see `pitchside.operators.skew`). The
functions are pickled by value, so executors need numpy and pyarrow but not this library.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCALE = 400.0
# Strength is a scaled Colley rating. The Colley system is solved to STRENGTH_TOLERANCE.
MEAN_STRENGTH = 100.0
STRENGTH_PER_WIN = 50.0
STRENGTH_TOLERANCE = 1e-10


def linked_groups(links: pa.Table) -> pa.Table:
    """Return the minimum id and size of each team's connected component in one league season."""
    teams, (home, away) = _encode_team_ids(links)
    root = np.arange(len(teams))
    while (root[home] != root[away]).any():
        np.minimum.at(
            root, np.maximum(root[home], root[away]), np.minimum(root[home], root[away])
        )
        while (root != root[root]).any():
            root = root[root]
    return _build_team_table(
        links, teams, group_id=teams[root], group_size=np.bincount(root)[root]
    )


def elo_ratings(games: pa.Table) -> pa.Table:
    """Update initial Elo ratings round by round for teams that only play each other."""
    games = games.sort_by([("season", "ascending"), ("round", "ascending")])
    columns = {name: games[name].to_numpy() for name in games.column_names}
    teams, team_idx = _encode_team_ids(games)
    ratings = np.empty(len(teams))
    ratings[team_idx] = columns["home_start"], columns["away_start"]
    home_score = (columns["home_margin"] + 1) / 2
    is_round_start = np.r_[
        True, (np.diff(columns["season"]) != 0) | (np.diff(columns["round"]) != 0)
    ]
    round_starts = np.flatnonzero(is_round_start).tolist()

    before = np.empty(team_idx.shape)
    after = np.empty(team_idx.shape)
    for round_slice in map(slice, round_starts, [*round_starts[1:], len(games)]):
        round_teams = team_idx[:, round_slice]
        home_rating, away_rating = before[:, round_slice] = ratings[round_teams]
        expected_score = 1 / (1 + 10 ** ((away_rating - home_rating) / ELO_SCALE))
        delta = ELO_STEP * (home_score[round_slice] - expected_score)
        np.add.at(ratings, round_teams[0], delta)
        np.subtract.at(ratings, round_teams[1], delta)
        after[:, round_slice] = ratings[round_teams]

    _, first_idx = np.unique(
        is_round_start.cumsum() * len(teams) + team_idx, return_index=True
    )
    keys = {
        name: columns[name][first_idx % len(games)]
        for name in ("league_id", "season", "round")
    }
    keys.update(team_id=teams[team_idx.flat[first_idx]])
    return pa.table(
        {
            **keys,
            "rating_before": before.flat[first_idx],
            "rating_after": after.flat[first_idx],
        }
    )


def strengths(games: pa.Table) -> pa.Table:
    """Solve the Colley system by conjugate gradient for teams that only play each other."""
    teams, team_idx = _encode_team_ids(games)
    team = team_idx.ravel()
    opponent = team_idx[::-1].ravel()
    margin = np.outer([1, -1], games["home_margin"].to_numpy()).ravel()
    played, wins, losses = (
        np.bincount(indices, minlength=len(teams))
        for indices in (team, team[margin > 0], team[margin < 0])
    )

    above_mean = np.zeros(len(teams))
    residual = STRENGTH_PER_WIN * (wins - losses)
    direction, rho = np.zeros(len(teams)), np.inf
    while np.abs(residual).max() > STRENGTH_TOLERANCE:
        preconditioned = residual / (2 + played)
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
        matvec = (2 + played) * direction - np.bincount(team, direction[opponent])
        step = rho / (direction @ matvec)
        above_mean = above_mean + step * direction
        residual = residual - step * matvec
    return _build_team_table(
        games, teams, mp=played, w=wins, l=losses, above_mean=above_mean
    )


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def decomposed(names: pa.Array) -> pa.Array:
    """Normalize names to Unicode NFD, which separates accents from their base letters."""
    return pa.array(
        [unicodedata.normalize("NFD", name) for name in names.to_pylist()], pa.string()
    )


def _encode_team_ids(games: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique team ids and two rows of indices into them: home and away."""
    team_ids = np.concatenate([games["home"].to_numpy(), games["away"].to_numpy()])
    teams, team_idx = np.unique(team_ids, return_inverse=True)
    return teams, team_idx.reshape(2, -1)


def _build_team_table(
    games: pa.Table, teams: np.ndarray, **metrics: np.ndarray
) -> pa.Table:
    keys = {
        name: pa.repeat(games[name][0], len(teams)) for name in ("league_id", "season")
    }
    return pa.table({**keys, "team_id": teams, **metrics})
