"""Tests for WARC validity, write/read round trips and predicate pushdown on headers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from random import Random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.functions import lit

from pitchside.llm import warc
from pitchside.llm.queries import archive_round_trip
from pitchside.llm.warc_records import format_record, gzip_member, scan_records
from pitchside.llm.warc_source import WarcReader
from tests.llm.support import data_dir, sort_rows, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# A payload crafted to look like the boundary between two WARC records.
NESTED_WARC_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type: str, uri: str | None, block: bytes) -> bytes:
    return format_record([("WARC-Type", record_type), ("WARC-Target-URI", uri)], block)


def test_duplicate_payloads_are_stored_once_and_resolved_on_read(spark, tmp_path):
    large_payload = "x" * 3_000_000
    rows = [
        (5, "http://a/\r\nX: y", NESTED_WARC_PAYLOAD),
        (2, None, NESTED_WARC_PAYLOAD),
        (None, "http://c", NESTED_WARC_PAYLOAD),
    ]
    rows += [
        (7, "http://d", None),
        (8, "http://e", ""),
        *[(9, "http://f", large_payload)] * 2,
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumn("payload", lit(1))
    warc.write_pages(pages, str(tmp_path))
    assert sort_rows(warc.read_pages(spark, str(tmp_path)).collect()) == sort_rows(
        [
            (5, "http://a/%0D%0AX: y", "revisit", 2, NESTED_WARC_PAYLOAD.encode()),
            (2, None, "response", None, NESTED_WARC_PAYLOAD.encode()),
            (None, "http://c", "revisit", 2, NESTED_WARC_PAYLOAD.encode()),
            (7, "http://d", "response", None, b""),
            (8, "http://e", "revisit", 7, b""),
            *[(9, "http://f", "response", None, large_payload.encode())] * 2,
        ]
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(NESTED_WARC_PAYLOAD.encode()) == 1
    assert (
        decompressed.count(
            f"WARC-Payload-Digest: sha1:{sha1_base32(NESTED_WARC_PAYLOAD.encode())}".encode()
        )
        == 3
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGES_SCHEMA
    )
    warc.write_pages(pages, str(tmp_path), min_revisit_bytes=3)
    actual = (
        warc.read_pages(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert dict(actual) == {0: None, 1: None, 2: None, 3: 2}


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert warc.read_pages(spark, str(tmp_path / "new")).count() == 0


def test_sample_data_round_trips(spark):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_sample_rows("sf0.001", "pages")
    }
    actual = {
        row[0]: row[1:3]
        for row in archive_round_trip(spark, data_dir("sf0.001")).collect()
    }
    assert actual == {
        n: (len(payload), sha1_base32(payload)) for n, payload in payloads.items()
    }


def test_predicate_pushdown_matches_sql_semantics_for_all_file_layouts(spark, tmp_path):
    records = [
        record("request", "http://a", b"1"),
        record("resource", "ftp://b", b"22"),
    ]
    records.append(record("warcinfo", None, b"333"))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "own.warc.gz").write_bytes(b"".join(map(gzip_member, records)))
    records_df = warc.read_records(spark, str(tmp_path))
    for predicate, payloads in {
        "record_type IN ('request', 'warcinfo') AND content_length > 1": [b"333"],
        "NOT startswith(target_uri, 'http')": [b"22"],
        "target_uri IS NULL OR length(payload) = 1": [b"1", b"333"],
        "true": [b"1", b"22", b"333"],
    }.items():
        actual = records_df.where(predicate).collect()
        assert sorted(row.payload for row in actual) == sorted(payloads * 4)


def test_only_header_predicates_are_pushed_down(tmp_path):
    payload_filter = ds.Not(ds.IsNull(("payload",)))
    reader = WarcReader(str(tmp_path), payloads=True, max_bytes=1, min_partitions=1)
    header_filter = ds.EqualTo(("record_type",), "response")
    assert reader.pushFilters([header_filter, payload_filter]) == [payload_filter]


def test_files_are_packed_into_partitions_by_size(tmp_path):
    sizes = {"a.warc": 90, "b.warc": 60, "c.warc.gz": 30, ".d.warc": 9, "e.txt": 9}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    reader = WarcReader(str(tmp_path), payloads=True, max_bytes=100, min_partitions=1)
    partitions = reader.partitions()
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert file_names == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_filtered_out_payload_is_not_decompressed():
    # Corrupt the first gzip member well past its headers, so only reading the payload fails.
    corrupted = bytearray(
        gzip_member(record("resource", None, Random(1).randbytes(200_000)))
    )
    corrupted[100_000:150_000] = bytes(50_000)
    archive = bytes(corrupted) + gzip_member(record("response", None, b"fine"))
    responses = scan_records(
        io.BytesIO(archive), lambda headers: headers["warc-type"] == "response"
    )
    assert [(response.offset, response.block) for response in responses] == [
        (len(corrupted), b"fine")
    ]
    with pytest.raises(ValueError, match="damaged"):
        list(scan_records(io.BytesIO(archive), lambda headers: True))


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_truncated_archive_raises(pack):
    archive = pack(record("resource", None, Random(2).randbytes(5_000)))
    with pytest.raises(ValueError, match="ends inside"):
        list(scan_records(io.BytesIO(archive[:-2_000]), lambda headers: True))
