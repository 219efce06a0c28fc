"""Data quality checks for matches that pass cleaning but have fields contradicting the result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.operators import cleaning

# Maps each finding to a SQL predicate template, evaluated for both sides of a raw fixture.
_QUALITY_CHECKS = {
    "not_played_out": "(fixture_status_short IN ('FT', 'AET', 'PEN')) IS NOT TRUE",
    "winner_flag": "(teams_{side}_winner IS TRUE) <> (goals_{side} > goals_{other})",
    "negative_goals": "least(goals_{side}, score_halftime_{side}) < 0",
    "halftime_above_final": "score_halftime_{side} > goals_{side}",
    "fulltime_differs": (
        "score_fulltime_{side} + coalesce(score_extratime_{side}, 0L) <> goals_{side}"
    ),
}


def find_suspect_results(raw: DataFrame) -> DataFrame:
    """Return one row per clean match and failed check on status, winner flags or period scores."""
    findings_sql = ", ".join(
        f"if(({rule.format(side='home', other='away')}) OR"
        f" ({rule.format(side='away', other='home')}), '{name}', NULL)"
        for name, rule in _QUALITY_CHECKS.items()
    )
    flagged = raw.selectExpr(
        "*", f"explode(array_compact(array({findings_sql}))) AS finding"
    )
    return (
        cleaning.parse_match_versions(flagged)
        .selectExpr(
            *("fixture_id", "finding", "league_id", "league_season AS season"),
            *(
                "league_round AS round",
                "fulltime_match_result AS score",
                "fixture_status_short",
            ),
        )
        .distinct()
    )
