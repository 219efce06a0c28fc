"""Tests for reading and writing CSV datasets, extracts and backups."""

from __future__ import annotations

import datetime
import gzip
import itertools

import pytest

from pitchside import schemas
from pitchside.sources import csv_files
from tests.support import create_df, values, week_timestamp

HEADER = "fixture.id,league.id,league.season"


def test_datasets_are_gzipped_and_backups_are_uncompressed(spark, tmp_path):
    df = spark.range(0, 1_000, 1, 1).selectExpr("id", "'Regular Season - 1' AS round")

    csv_files.write_csv(df, str(tmp_path / "dataset"))
    backup_name = csv_files.write_backup(df, str(tmp_path), "rounds")

    (gzip_file,), (plain_file,) = (
        (tmp_path / name).glob("part-*") for name in ("dataset", backup_name)
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert 5 * gzip_file.stat().st_size < plain_file.stat().st_size


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: all strings of up to three characters that need special handling in CSV.
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "\U0001f981"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    schema = {"first": "string", "at": "timestamp_ntz", "last": "string"}
    rows = [
        {"first": text, "at": week_timestamp(1), "last": text}
        for text in [*texts, "null", "\\N", None]
    ]
    source_df = create_df(spark, schema, rows)

    csv_files.publish_csv(source_df, str(tmp_path))

    assert values(csv_files.read_csv(spark, str(tmp_path), schema)) == values(source_df)


def test_extract_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER},fixture.referee,surplus\n1,5,2020,Ann,x\n"
    )
    (tmp_path / "b.csv").write_bytes(
        b"goals.home,league.season,league.id,fixture.id\r\n3,2021,5,2\r\n"
    )

    raw_df = csv_files.read_extracts(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    )

    assert dict(raw_df.dtypes) == schemas.RAW_FIXTURES
    assert values(
        raw_df, "fixture_id", "league_season", "fixture_referee", "goals_home"
    ) == [
        (1, 2020, "Ann", None),
        (2, 2021, None, 3),
    ]


def test_read_extracts_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER},goals.home\n1,5,2020,many\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_extracts(spark, [str(tmp_path)]).collect()


def test_read_extracts_fails_on_inconsistent_headers_within_extract(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,5,2020\n")
    (tmp_path / "b.csv").write_text("league.id,fixture.id,league.season\n5,2,2020\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_extracts(spark, [str(tmp_path)]).collect()


def test_read_extracts_requires_key_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("fixture.id,league.id\n1,5\n")
    with pytest.raises(ValueError, match="league_season"):
        csv_files.read_extracts(spark, [str(tmp_path)])


def test_keep_empty_text_distinguishes_empty_string_from_null(spark, tmp_path):
    teams_df = create_df(
        spark, schemas.TEAMS, [{"team_id": 1, "team_name": ""}, {"team_id": 2}]
    )
    csv_files.publish_csv(teams_df, str(tmp_path), keep_empty_text=True)
    assert values(csv_files.read_csv(spark, str(tmp_path), schemas.TEAMS)) == [
        (1, ""),
        (2, None),
    ]


def test_backup_overwrites_only_backup_with_same_name(spark, tmp_path):
    backup_dir = tmp_path / "not" / "there"
    run_date = datetime.date(2022, 3, 4)

    def read_backup(name: str) -> list[tuple]:
        return values(spark.read.csv(str(backup_dir / name), "id long", header=True))

    suffixed_name = csv_files.write_backup(
        spark.range(1), str(backup_dir), "ids", "full", run_date
    )
    csv_files.write_backup(spark.range(3), str(backup_dir), "ids", run_date=run_date)
    default_name = csv_files.write_backup(
        spark.range(7, 8), str(backup_dir), "ids", run_date=run_date
    )

    assert (suffixed_name, default_name) == (
        "ids_2022_03_04_full.csv",
        "ids_2022_03_04.csv",
    )
    assert (read_backup(suffixed_name), read_backup(default_name)) == ([(0,)], [(7,)])
    assert not any(entry.is_dir() for entry in (backup_dir / default_name).iterdir())


def test_backup_date_defaults_to_today(spark, tmp_path):
    start_date = datetime.date.today()
    backup_name = csv_files.write_backup(spark.range(1), str(tmp_path), "ids")
    assert backup_name in {
        f"ids_{day:%Y_%m_%d}.csv" for day in (start_date, datetime.date.today())
    }
