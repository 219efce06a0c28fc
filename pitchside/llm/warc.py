"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from pitchside.llm.columns import digest, bind_once, text_or_empty
from pitchside.llm.frames import (
    broadcast_if_small,
    aggregate_for_skew_join,
    stored,
    with_lookup_columns,
)
from pitchside.llm.warc_source import WarcSource

_PAGE_HEADER = "Page-ID"
_MAX_BROADCAST_ORIGINALS = 200_000
# Constants defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives at a path, returning one row per record (see `WarcSource`).

    Spark 4.1 retains only the filters most recently pushed down to a loaded Python data source,
    so call this separately for each side of a union or join whose sides use different filters.
    """
    register(spark)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.format("warc").load(
        path, payloads=payloads, minPartitions=parallelism
    )
    # An always-true predicate stops a query from inheriting the previous query's pushed filters.
    return records.where("content_length >= 0")


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
) -> None:
    """Append one record per ``page_id``, ``url``, ``html`` row to the archives in a directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. Rows that tie for the lowest id,
    such as duplicate rows, are all responses. Null html becomes an empty payload, and a null id or
    URL omits the corresponding header. Line breaks in a URL are percent-encoded. Empty input
    produces a directory with no files.
    """
    register(pages.sparkSession)
    html = text_or_empty("html")
    keyed_pages = pages.select(
        "page_id",
        regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        html.cast("binary").alias("payload"),
        digest(html).alias("payload_key"),
    )
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = (
        keyed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.min(sort_key).alias("first"), count("*").alias("pages"))
        .where("pages > 1")
        .select("payload_key", "first.page_id", "first.url")
    )
    date = (
        (capture_time or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    originals = broadcast_if_small(stored(originals), _MAX_BROADCAST_ORIGINALS)
    records = with_lookup_columns(
        keyed_pages,
        col("payload_key"),
        originals,
        lambda original: _build_record_columns(original, date),
    )
    records.select("headers", "block").write.format("warc").save(path, mode="append")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit takes its payload from the response it references, and ``refers_to`` holds that
    response's page id. Both are null if the response is missing from the archives.
    """

    def read_by_type(record_type: str) -> DataFrame:
        records = read_records(spark, path).where(col("record_type") == record_type)
        page_id = col("headers")[_PAGE_HEADER.lower()].try_cast("long")
        return records.withColumns({"page_id": page_id, "url": col("target_uri")})

    page_cols = ["page_id", "url", "record_type"]
    revisits = stored(
        read_by_type("revisit").select(*page_cols, col("refers_to").alias("record_id"))
    )
    referenced_responses = read_by_type("response").join(
        revisits.select("record_id").distinct(), "record_id"
    )
    dedup_aggs = (
        F.min("page_id").alias("refers_to"),
        F.min("payload").alias("payload"),
    )
    originals = aggregate_for_skew_join(referenced_responses, "record_id", *dedup_aggs)
    responses = read_by_type("response").select(
        *page_cols, lit(None).alias("refers_to"), "payload"
    )
    return responses.unionByName(
        revisits.join(originals, "record_id", "left").drop("record_id")
    )


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase Base32, as used in WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return translate(
        bind_once(sha1(payload), hex_to_base32), conv_alphabet, base32_alphabet
    )


def _make_record_id(page_id: Column, url: Column) -> Column:
    """Derive a deterministic id from the page so that a retried task writes the same records."""
    page_hash = md5(to_json(array(page_id.cast("string"), url, F.hex("payload_key"))))
    uuid_str = regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return concat(lit("<urn:uuid:"), uuid_str, lit(">"))


def _build_record_columns(original: Column, date: str) -> dict[str, Column]:
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(col("page_id"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _make_record_id(col("page_id"), col("url")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _make_record_id(original.page_id, original.url)
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.url),
        _PAGE_HEADER: col("page_id").cast("string"),
        "Content-Type": lit(_HTTP_RESPONSE),
    }
    http_headers = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast(
        "binary"
    )
    return {
        "headers": map_from_arrays(lit(list(headers)), array(*headers.values())),
        "block": when(is_revisit, http_headers).otherwise(
            concat(http_headers, "payload")
        ),
    }
