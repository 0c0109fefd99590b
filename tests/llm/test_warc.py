"""WARC read and write tests. The pages, file corruption and URL header injection are all synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from cohortlens import runtime
from cohortlens.llm import queries, queries_sql, warc
from tests.llm import corpus
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)

SCHEMA = "page_id long, url string, html string"
LONG = "é" * 500
SHORT = "x" * 999
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀" * 200_000
# Pairs of (page, ID of the page its revisit record should refer to). None means a response record.
PAGES = [
    ((1, "http://a.example/ä b", LONG), 5),
    ((5, None, LONG), None),
    ((5, None, LONG), None),
    ((None, "http://a.example/\r\nWARC-Type: revisit", LONG), 5),
    ((2, "", SHORT), None),
    ((3, "http://b.example/", SHORT), None),
    ((4, "http://b.example/", None), None),
    ((6, "http://b.example/", ""), None),
    ((-7, "http://c.example/", NESTED), None),
]
EXPECTED_RECORDS = [
    (
        *page[:2],
        "revisit" if refers_to else "response",
        refers_to,
        (page[2] or "").encode(),
    )
    for page, refers_to in PAGES
]


@pytest.fixture
def pages(spark):
    return corpus.with_clashing_columns(
        corpus.frame(spark, [page for page, _ in PAGES], SCHEMA)
    )


def test_archived_pages_query_matches_reference_sql(spark, shared_corpus):
    result = queries.archived_pages(spark, shared_corpus).toArrow()
    assert_matches_sql(
        result, create_duckdb_connection(shared_corpus), queries_sql.ARCHIVED_PAGES_SQL
    )


def test_round_trip_preserves_edge_case_pages(pages, tmp_path):
    archive_path = str(tmp_path / "än archive")
    index = warc.write_archive(pages, archive_path, file_bytes=500)
    assert_same_rows(warc.read_pages(index, archive_path), EXPECTED_RECORDS)
    assert_same_rows(
        warc.read_pages(index.where("page_id = 1"), archive_path), EXPECTED_RECORDS[:1]
    )
    assert warc.read_pages(
        warc.write_archive(pages.where("false"), f"{archive_path}2"), f"{archive_path}2"
    ).isEmpty()


def test_files_are_valid_warc_and_index_covers_every_byte(pages, tmp_path):
    index = warc.write_archive(
        pages, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    ).toPandas()
    records = []
    for file_name, entries in index.sort_values("offset").groupby("file"):
        content = (tmp_path / "records" / file_name).read_bytes()
        assert [0, *(entries.offset + entries.length)] == [
            *entries.offset,
            len(content),
        ]
        stream = io.BytesIO(gzip.decompress(content))
        while version := stream.readline():
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            records.append(
                (
                    headers,
                    stream.read(int(headers["Content-Length"])).split(b"\r\n\r\n", 1)[
                        1
                    ],
                )
            )
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert headers["WARC-Date"] == "2024-05-06T00:00:00Z"

    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert (
        sorted(headers["WARC-Type"] for headers, _ in records)
        == ["response"] * 7 + ["revisit"] * 2
    )
    for headers, _ in records:
        digest = hashlib.sha1(
            payloads[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
        ).digest()
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(digest).decode()}"
        )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        (0, 10),
        (10, 5),
        (10, 5),
        (20, 5),
        (31, 4),
        (35, 30),
        (65, 100),
        (65, 100),
    ]
    reads = list(warc.coalesce_ranges(ranges, max_gap=5, max_read=40))
    assert [read[:2] for read in reads] == [(0, 25), (31, 65), (65, 165)]
    assert [byte_range for read in reads for byte_range in read[2]] == ranges


def test_corrupt_record_raises_only_when_read(pages, tmp_path):
    index = warc.write_archive(pages.coalesce(1), str(tmp_path))
    corrupt_entry = index.where("page_id = 2").first()
    with open(tmp_path / "records" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + 30)
        file.write(b"damage")
    assert warc.read_pages(index.where("page_id != 2"), str(tmp_path)).count() == 7
    with pytest.raises(PythonException, match=f"at offset {corrupt_entry.offset}"):
        warc.read_pages(index, str(tmp_path)).collect()


@pytest.mark.usefixtures("many_partitions")
def test_heavily_duplicated_payload_does_not_skew_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    pages = spark.range(2000).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", "repeat('x', 1000) AS html"
    )
    index = warc.write_archive(pages, str(tmp_path))
    actual = (
        warc.read_pages(index, str(tmp_path))
        .selectExpr("refers_to", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (actual.refers_to == 1999).sum() == 1999
    assert (
        max(
            actual.task.value_counts().max(), index.toPandas().file.value_counts().max()
        )
        < 700
    )
