"""Parsing of raw fixtures API responses: JSON bodies with one nested object per fixture."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    schema_of_variant,
    sha2,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from pitchside import schemas
from pitchside.functions.parsing import evaluate_once

HTTP_OK = 200

_GOALS_TYPE = "struct<home: int, away: int>"
_TEAM_TYPE = "struct<id: bigint, name: string, logo: string, winner: boolean>"
FIXTURE_JSON_SCHEMA = f"""
    fixture struct<
        id: bigint, referee: string, timezone: string, date: string, timestamp: bigint,
        periods: struct<first: bigint, second: bigint>,
        venue: struct<id: bigint, name: string, city: string>,
        status: struct<long: string, short: string, elapsed: int>
    >,
    league struct<
        id: bigint, name: string, country: string, logo: string, flag: string,
        season: int, round: string
    >,
    teams struct<home: {_TEAM_TYPE}, away: {_TEAM_TYPE}>,
    goals {_GOALS_TYPE},
    score struct<halftime: {_GOALS_TYPE}, fulltime: {_GOALS_TYPE}, extratime: {_GOALS_TYPE}, penalty: {_GOALS_TYPE}>
"""

# Spark stops parsing after the first JSON value. Each body is therefore wrapped in an envelope,
# followed by a sentinel (``seal``) that is only reached if the body is exactly one valid value.
# The sentinel is the body's own hash, which the body cannot contain.
_ENVELOPE_TEMPLATE = '{"bodies":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}'
_ENVELOPE_SCHEMA = (
    "bodies array<struct<response: array<string>, seal: string>>, malformed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Only bodies matching this pattern can have a string element that parses as a JSON object.
_QUOTED_OBJECT_PATTERN = r'[\[,]\s*"[ {\\]'


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into an array of fixture JSON strings, or a ``reason`` it is unusable."""
    body_hash = sha2("body", 256)
    wrapped_body = format_string(_ENVELOPE_TEMPLATE, body_hash, "body")
    envelope = evaluate_once(
        from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed_df = responses_df.withColumn("envelope", envelope).select("*", "envelope.*")
    sentinels_match = expr(
        "array(get(bodies, 0).seal, get(bodies, 2).seal)"
    ) == array_repeat(body_hash, 2)
    is_well_formed = expr("malformed IS NULL AND size(bodies) = 3") & sentinels_match
    elements = expr("get(bodies, 1).response")
    reason = (
        when(~col("status_code").eqNullSafe(HTTP_OK), "bad_status")
        .when(col("body").isNull(), "no_body")
        .when(~is_well_formed.eqNullSafe(True), "malformed_body")
        .when(elements.isNull(), "no_fixture_list")
    )
    return parsed_df.select(
        "response_id",
        "requested_at",
        "status_code",
        reason.alias("reason"),
        when(reason.isNull(), _nullify_json_strings(elements)).alias("elements"),
    )


def filter_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of `parse_responses` that have no fixture list, with the reason."""
    return parsed_df.where("reason IS NOT NULL").drop("elements")


def filter_unusable_or_empty_responses(parsed_df: DataFrame) -> DataFrame:
    """Like `filter_unusable_responses`, but also report empty fixture lists as ``no_fixtures``."""
    reason = coalesce("reason", when(size("elements") == 0, "no_fixtures"))
    return filter_unusable_responses(parsed_df.withColumn("reason", reason))


def flatten_response_fixtures(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `parse_responses` output to one flat row per fixture; mistyped values become null.

    ``extra_columns`` names additional response columns to keep.
    """
    response_columns = ("response_id", *extra_columns)
    nested_df = parsed_df.selectExpr(
        *response_columns, "posexplode(elements) AS (place, element)"
    ).select(
        *response_columns,
        (col("place") + 1).alias("element_no"),
        from_json("element", FIXTURE_JSON_SCHEMA).alias("element"),
    )
    return flatten(nested_df.select(*response_columns, "element_no", "element.*"))


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path."""
    return df.selectExpr(
        *[
            f"{'.'.join(map(schemas.quoted, path))} AS {schemas.quoted(separator.join(path))}"
            for path in _iter_leaf_paths(df.schema)
        ]
    )


def _nullify_json_strings(elements: Column) -> Column:
    """Replace elements that are JSON strings with null, since Spark returns them unquoted."""
    variants = from_json("body", "response array<variant>").response
    string_flags = transform(
        variants, lambda value: schema_of_variant(value) == "STRING"
    )
    masked = zip_with(
        elements,
        string_flags,
        lambda text, is_string: when(is_string, None).otherwise(text),
    )
    return when(col("body").rlike(_QUOTED_OBJECT_PATTERN), masked).otherwise(elements)


def _iter_leaf_paths(struct: StructType) -> Iterator[list[str]]:
    for field in struct.fields:
        if isinstance(field.dataType, StructType):
            yield from (
                [field.name, *subpath] for subpath in _iter_leaf_paths(field.dataType)
            )
        else:
            yield [field.name]
