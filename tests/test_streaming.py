"""Test streaming jobs with split, duplicate and out-of-order pulls across restarts."""

from __future__ import annotations

import datetime

import pytest

from pitchside import schemas
from pitchside.cli import main
from pitchside.sources import csv_files
from pitchside.streaming import landing, live_tables
from pitchside.streaming.triggers import start_update_stream
from pitchside.warehouse import tables
from tests.support import fixture, create_df, pull, values, write_sources

# The first match is reported as a win, then as a draw on another day against another team.
RESCHEDULED_FIELDS = {
    "fixture_date": "2022-07-30T15:00:00+00:00",
    "fixture_referee": 'A "B",\nC',
}
FIRST_PULL = pull(1, fixture(1, 1, 1, 2, "1:0"), fixture(2, 2, 3, 1))
SECOND_PULL = pull(
    2, fixture(1, 1, 1, 4, "2:2", **RESCHEDULED_FIELDS), fixture(2, 2, 3, 1, "0:1")
)
ARRIVAL_SCENARIOS = {
    "in_order": [FIRST_PULL, SECOND_PULL + FIRST_PULL],
    "late_and_split": [SECOND_PULL[:1], FIRST_PULL + SECOND_PULL[1:]],
}
EXPECTED_WEEKLY_TOTALS = [
    (1, datetime.date(2022, 7, 25), 1, 1, 4, 1.0),
    (1, datetime.date(2022, 8, 8), 1, 0, 1, 0.0),
]


def write_input_batch(spark, input_dir, rows: list[dict]) -> None:
    csv_files.write_csv(
        csv_files.with_dotted_names(
            create_df(spark, schemas.WEEKLY_PULLS, rows).coalesce(1)
        ),
        input_dir,
    )


@pytest.fixture(params=ARRIVAL_SCENARIOS)
def run(request, spark, store, tmp_path):
    """Return a function that runs a stream after each input batch, then once with no new data."""
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def run_stream(*command: str, extra_args: tuple[str, ...] = ()) -> list[dict]:
        for batch in [*ARRIVAL_SCENARIOS[request.param], None]:
            if batch:
                write_input_batch(spark, input_dir, batch)
            main([*command, input_dir, *extra_args, store.path, checkpoint_dir])
        return [row for batch in ARRIVAL_SCENARIOS[request.param] for row in batch]

    return run_stream


def test_landing_appends_each_row_exactly_once(spark, store, run):
    expected_df = create_df(spark, schemas.WEEKLY_PULLS, run("stream", "landing"))
    assert values(spark.read.parquet(store.path)) == values(expected_df)


def test_results_stream_deduplicates_scores(spark, store, run):
    run("stream", "results")
    emitted_scores = values(
        spark.read.parquet(store.path), "fixture_id", "goals_home", "goals_away"
    )
    assert emitted_scores == [(1, 1, 0), (1, 2, 2), (2, 0, 1)]


def test_facts_use_first_result_and_latest_schedule(store, run):
    run("stream", "facts")
    columns = ("fixture_id", "team_away_id", "goals_home", "goals_away", "no_draw_away")
    assert values(store.read(tables.FACT_RESULTS), *columns) == [
        (1, 4, 1, 0, 0),
        (2, 1, 0, 1, 1),
    ]


def test_standings_use_latest_pull(store, run, tmp_path):
    teams_dir = write_sources(
        tmp_path, {"teams": [{"team_id": team_id} for team_id in (1, 2, 3)]}
    )
    run("stream-standings", extra_args=(teams_dir,))
    overall_df = store.read(live_tables.CURRENT_STANDINGS).where(
        "standings_type_id = 1"
    )
    assert values(overall_df, "round", "team_position", "team_id", "pts") == [
        (2, 1, 1, 4),
        (2, 3, 3, 0),
    ]


def test_streaks_use_first_reported_results(store, run):
    run("stream", "streaks")
    streaks_df = store.read(live_tables.TEAM_STREAKS)
    assert values(streaks_df, "team_id", "no_draw_series", "draw_series") == [
        (1, 2, 0),
        (2, 1, 0),
        (3, 1, 0),
    ]


def test_rescheduled_match_is_removed_from_original_week(store, run):
    run("stream", "draw-rates")
    assert values(store.read(live_tables.WEEKLY_DRAW_RATES)) == EXPECTED_WEEKLY_TOTALS


def test_failed_batch_is_retried_and_replay_is_idempotent(spark, store, tmp_path):
    def update_and_fail(transaction, batch_df) -> None:
        live_tables.update_draw_rates(transaction, batch_df)
        raise InterruptedError

    for batch in (FIRST_PULL, SECOND_PULL):
        write_input_batch(spark, tmp_path / "inbox", batch)
    stream_df = landing.read_pull_stream(spark, tmp_path / "inbox", files_per_batch=1)
    failing_query = start_update_stream(
        stream_df, store, update_and_fail, tmp_path / "progress", None
    )
    with pytest.raises(Exception, match="InterruptedError"):
        failing_query.awaitTermination()

    for checkpoint_name in ("progress", "forgotten"):
        live_tables.keep_draw_rates_current(
            stream_df, store, tmp_path / checkpoint_name
        ).awaitTermination()
        assert (
            values(store.read(live_tables.WEEKLY_DRAW_RATES)) == EXPECTED_WEEKLY_TOTALS
        )
