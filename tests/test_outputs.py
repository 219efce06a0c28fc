"""Tests for query side outputs and approximate pull coverage."""

from __future__ import annotations

import pytest

from pitchside import schemas
from pitchside.cli import main
from pitchside.jobs import reports
from pitchside.plans.matches.queries import rejected_fixtures
from pitchside.plans.quality.queries import approx_pull_coverage
from pitchside.plans.registry import discover_queries
from pitchside.sources.versions import read_published
from tests.support import data_dir, connect_duckdb, values


def test_unusable_responses_are_reported(spark, folders, tmp_path):
    main(
        [
            "extract",
            folders["awkward"],
            str(tmp_path / "raw.csv"),
            str(tmp_path / "report"),
        ]
    )
    assert values(
        read_published(spark, str(tmp_path / "report")), "response_id", "reason"
    ) == [
        (3, "malformed_body"),
        (4, "bad_status"),
        (5, "no_body"),
    ]


def test_rejected_fixtures_are_quarantined_with_all_columns(spark, folders, tmp_path):
    rejected_fixtures(spark, folders["awkward"], str(tmp_path))
    assert read_published(spark, str(tmp_path)).columns == [
        *schemas.RAW_FIXTURES,
        "reason",
        "copies",
    ]


def test_league_report_covers_selected_seasons(spark, folders, tmp_path):
    main(["report", folders["awkward"], str(tmp_path), "--seasons", "2017", "2021"])

    report_dfs = {
        name: reports.read_league_report(spark, str(tmp_path), name)
        for name in reports.REPORT_TABLES
    }
    assert values(report_dfs["summary"].where("league_id = 1"), "seasons") == [
        ("2017, 2021",)
    ]
    assert not any(df.isEmpty() for df in report_dfs.values())
    with pytest.raises(ValueError, match="unknown seasons"):
        main(["report", folders["awkward"], str(tmp_path), "--seasons", "1999"])


def test_cli_publishes_query_output_and_lists_superseded_versions(
    spark, folders, tmp_path, capsys
):
    for _ in range(2):
        main(
            ["query", "country_leagues", folders["awkward"], "--output", str(tmp_path)]
        )
    capsys.readouterr()
    main(["superseded", str(tmp_path)])

    assert read_published(spark, str(tmp_path)).count() == 4
    assert capsys.readouterr().out.split() == [
        str(version_dir) for version_dir in tmp_path.glob("v000001-*")
    ]


def test_cli_lists_every_query_with_description(spark, capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize("sources", ["awkward", "empty", "sf0.1"])
def test_approx_pull_coverage_is_close_to_exact_counts(spark, folders, sources):
    source_dir = folders.get(sources) or data_dir(sources)
    exact_counts = connect_duckdb(source_dir).sql("""WITH weekly AS (
               SELECT coalesce(league_country, 'unknown') AS country,
                   date_trunc('week', pulled_at)::DATE AS week_start, list(fixture_id) AS fixtures,
                   list(teams_home_id) || list(teams_away_id) AS teams
               FROM weekly_pulls GROUP BY country, week_start)
           SELECT country, week_start, len(fixtures), list_unique(fixtures), list_unique(teams),
               list_unique(flatten(list(fixtures) OVER (PARTITION BY country ORDER BY week_start)))
           FROM weekly ORDER BY ALL""")

    for approx_row, exact_row in zip(
        values(approx_pull_coverage(spark, source_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
