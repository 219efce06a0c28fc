"""Tests for parsing the provider's JSON responses. All bodies, valid or not, are synthetic."""

from __future__ import annotations

import json

from pitchside import schemas
from pitchside.sources import responses
from tests.support import create_df, values

VALID_RESPONSE_BODY = '{"response": [{"fixture": {"id": 1}}]}'


def parse_test_responses(spark, *raw_responses: tuple[int | None, str | None]):
    rows = [
        {"response_id": response_id, "status_code": status, "body": body}
        for response_id, (status, body) in enumerate(raw_responses)
    ]
    return responses.parse_responses(create_df(spark, schemas.API_RESPONSES, rows))


def test_only_well_formed_json_object_with_fixture_list_is_usable(spark):
    expected_reasons = {
        (429, VALID_RESPONSE_BODY): "bad_status",
        (None, VALID_RESPONSE_BODY): "bad_status",
        (200, None): "no_body",
        (200, ""): "malformed_body",
        (200, "<html>busy</html>"): "malformed_body",
        (200, VALID_RESPONSE_BODY[:-1]): "malformed_body",
        (200, VALID_RESPONSE_BODY[:-2]): "malformed_body",
        (200, VALID_RESPONSE_BODY + " and more"): "malformed_body",
        (200, VALID_RESPONSE_BODY + "]}"): "malformed_body",
        (200, VALID_RESPONSE_BODY + '],"closed":true} junk'): "malformed_body",
        (200, VALID_RESPONSE_BODY + ',{"seal":""}]} junk'): "malformed_body",
        (
            200,
            VALID_RESPONSE_BODY + '],"bodies":[{},' + VALID_RESPONSE_BODY,
        ): "malformed_body",
        (200, VALID_RESPONSE_BODY + VALID_RESPONSE_BODY): "malformed_body",
        (200, f"{VALID_RESPONSE_BODY},{VALID_RESPONSE_BODY}"): "malformed_body",
        (200, f"[{VALID_RESPONSE_BODY}]"): "malformed_body",
        (200, VALID_RESPONSE_BODY.replace('"', "'")): "malformed_body",
        (200, VALID_RESPONSE_BODY.replace("1", "tru")): "malformed_body",
        (200, VALID_RESPONSE_BODY.replace("1", "NaN")): "malformed_body",
        (200, '{"response": {"fixture": {"id": 1}}}'): "malformed_body",
        (200, '{"response": null}'): "no_fixture_list",
        (200, '{"message": "no access"}'): "no_fixture_list",
    }
    parsed_df = parse_test_responses(spark, *expected_reasons)

    assert values(
        responses.filter_unusable_responses(parsed_df), "response_id", "reason"
    ) == list(enumerate(expected_reasons.values()))
    assert responses.flatten_response_fixtures(parsed_df).isEmpty()


def test_empty_fixture_list_is_usable(spark):
    assert responses.filter_unusable_responses(
        parse_test_responses(spark, (200, ' {"response": []}\n'))
    ).isEmpty()


def test_empty_fixture_list_is_reported_as_no_fixtures(spark):
    parsed_df = parse_test_responses(
        spark,
        (200, '{"response": []}'),
        (200, VALID_RESPONSE_BODY),
        (500, VALID_RESPONSE_BODY),
    )
    actual = values(
        responses.filter_unusable_or_empty_responses(parsed_df), "response_id", "reason"
    )
    assert actual == [(0, "no_fixtures"), (2, "bad_status")]


def test_json_encoded_string_is_not_parsed_as_fixture(spark):
    fixture = {"fixture": {"id": 7}}
    body = json.dumps(
        {"response": [json.dumps(fixture), fixture, "\n" + json.dumps(fixture)]}
    )
    fixtures_df = responses.flatten_response_fixtures(
        parse_test_responses(spark, (200, body))
    )
    assert values(fixtures_df, "element_no", "fixture_id") == [
        (1, None),
        (2, 7),
        (3, None),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    elements = [
        {
            "fixture": {"id": "7", "referee": 'Zoë "Z"'},
            "goals": {"home": 1.5, "away": 2},
        },
        None,
        {
            "fixture": {"id": {"deep": [1]}, "referee": 5},
            "goals": {"home": 2**40, "away": 0},
        },
        {
            "fixture": [],
            "teams": {"home": {"winner": "yes", "id": 3}},
            "goals": {"away": 1},
        },
        12,
    ]
    fixtures_df = responses.flatten_response_fixtures(
        parse_test_responses(spark, (200, json.dumps({"response": elements})))
    )

    columns = (
        "fixture_id",
        "fixture_referee",
        "teams_home_id",
        "goals_home",
        "goals_away",
    )
    assert values(fixtures_df, "element_no", *columns, "teams_home_winner") == [
        (1, None, 'Zoë "Z"', None, None, 2, None),
        (2, None, None, None, None, None, None),
        (3, None, "5", None, None, 0, None),
        (4, None, None, 3, None, 1, None),
        (5, None, None, None, None, None, None),
    ]


def test_flatten_names_columns_by_nested_field_path(spark):
    nested_df = spark.sql(
        "SELECT 1 AS a, named_struct('c', 2, 'd', named_struct('e', 3)) AS b"
    )
    assert responses.flatten(nested_df, ".").first().asDict() == {
        "a": 1,
        "b.c": 2,
        "b.d.e": 3,
    }
