import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from outreach.llm import jobs, jobs_sql, warc
from outreach.llm.warc_format import parse_records
from outreach.operators.joins import MAX_LOOKUP_BYTES_SETTING
from tests.llm.support import query_duckdb, table
from tests.support import physical_plan

FIELDS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
LARGE = "<p>" + "é" * 900
JUST_UNDER = "a" * 999
EXACTLY = "ü" * 500
# Synthetic payload that mimics a WARC record boundary.
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 40
PAGES = [
    *((page_id, f"http://example.com/{page_id}", LARGE) for page_id in range(30)),
    (40, "http://example.com/a b\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADERS),
    (41, None, EMBEDDED_WARC_HEADERS),
    (50, "http://example.com/é", JUST_UNDER),
    (51, "", JUST_UNDER),
    (60, "http://example.com/x", EXACTLY),
    (-61, "http://example.com/x", EXACTLY),
    (70, "http://example.com/null", None),
    (71, "http://example.com/empty", ""),
    (80, "http://example.com/long", "long " * 400_000),
]


@pytest.mark.parametrize("rows", [PAGES, []])
def test_job_matches_reference_sql(spark, tmp_path, rows):
    pages_df = table(spark, FIELDS, rows)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(map(tuple, jobs.archive_pages(spark, str(tmp_path)).collect()))
    assert actual == query_duckdb(jobs_sql.ARCHIVED_PAGES, pages=pages_df.toArrow())
    revisits = {row[0]: row[4] for row in actual if row[3] == "revisit"}
    assert revisits == (
        {**dict.fromkeys(range(29), 29), 40: 41, -61: 60} if rows else {}
    )


def test_payloads_round_trip_through_small_spec_compliant_archives(spark, tmp_path):
    rows = [*PAGES, PAGES[3], PAGES[29], (None, None, LARGE), (None, None, None)]
    records_df = warc.build_response_records(
        table(spark, FIELDS, rows), datetime(2024, 5, 6, tzinfo=UTC)
    )
    warc.write_archives(
        warc.deduplicate(records_df), f"{tmp_path}/out", archive_bytes=3000
    )
    resolved = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).collect()
    assert sorted(
        (str(row.page_id), row.payload.decode()) for row in resolved
    ) == sorted((str(page_id), html or "") for page_id, _, html in rows)

    warc.rename_to_warc_gz(spark, f"{tmp_path}/out")
    files = list((tmp_path / "out").glob("*.warc.gz"))
    gzip_members = []
    for file in files:
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    assert len(files) > 3 and len(gzip_members) == len(rows)
    for member in gzip_members:
        raw_headers, _, block = member.partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        digest = base64.b32encode(hashlib.sha1(block[:-4]).digest()).decode()
        assert int(headers["Content-Length"]) == len(block) - 4
        assert headers["WARC-Block-Digest"] == f"sha1:{digest}"
        if headers["WARC-Type"] == "revisit":
            assert (
                headers["WARC-Profile"].endswith("identical-payload-digest")
                and len(block) < 100
            )
            assert headers["WARC-Refers-To-Date"] == "2024-05-06T00:00:00Z"


def test_incomplete_write_is_rejected_and_partial_rename_loses_no_records(
    spark, tmp_path
):
    pages_df = spark.range(50, numPartitions=5).selectExpr(
        "id AS page_id", "'u' AS url"
    )
    failing_df = pages_df.selectExpr(
        "*", "IF(page_id = 44, raise_error('stopped'), 'page') AS html"
    )
    with pytest.raises(Exception, match="stopped"):
        warc.write_archives(
            warc.build_response_records(failing_df),
            f"{tmp_path}/stopped",
            archive_bytes=1,
        )
    with pytest.raises(ValueError, match="stopped were not written to the end"):
        warc.read_archives(spark, f"{tmp_path}/*")

    records_df = warc.build_response_records(pages_df.selectExpr("*", "'page' AS html"))
    warc.write_archives(records_df, f"{tmp_path}/whole", archive_bytes=1)
    with pytest.raises(FileExistsError):
        warc.write_archives(records_df, f"{tmp_path}/whole")
    for file in sorted((tmp_path / "whole").glob("part-*"))[:23]:
        renamed_file = file.rename(file.with_suffix(".warc.gz"))
    rows = warc.read_archives(spark, f"{tmp_path}/whole").collect()
    assert sorted(row.page_id for row in rows) == list(range(50))
    assert warc.read_archives(spark, str(renamed_file)).count() == 1
    (tmp_path / "whole" / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="not written to the end"):
        warc.read_archives(spark, f"{tmp_path}/whole")


def test_deduplicate_shuffles_payloads_only_above_broadcast_threshold(spark, tmp_path):
    table(spark, FIELDS, PAGES).write.parquet(f"{tmp_path}/pages")
    records_df = warc.build_response_records(spark.read.parquet(f"{tmp_path}/pages"))
    broadcast_df = warc.deduplicate(records_df)
    spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "0")
    try:
        salted_df = warc.deduplicate(records_df)
    finally:
        spark.conf.unset(MAX_LOOKUP_BYTES_SETTING)
    assert "hashpartitioning" not in physical_plan(
        broadcast_df
    ) and "salt" in physical_plan(salted_df)
    assert set(broadcast_df.collect()) == set(salted_df.collect())


def test_deduplicates_across_crawls(spark, tmp_path):
    for crawl, rows in enumerate([PAGES[:5], PAGES[5:8]]):
        records_df = warc.deduplicate(
            warc.build_response_records(table(spark, FIELDS, rows))
        )
        warc.write_archives(records_df, f"{tmp_path}/crawl{crawl}")
    merged_df = warc.deduplicate(warc.read_archives(spark, f"{tmp_path}/crawl*"))
    originals_df = warc.resolve_revisits(merged_df).select(
        "page_id", "original_page_id"
    )
    assert dict(originals_df.collect()) == {**dict.fromkeys(range(7), 7), 7: None}
    unresolved = warc.resolve_revisits(merged_df.filter("page_id = 2")).collect()
    assert [(row.payload, row.original_page_id) for row in unresolved] == [(None, None)]


def test_final_record_over_16_mb_round_trips(spark, tmp_path):
    page_df = spark.sql(
        f"SELECT 1 AS page_id, 'u' AS url, repeat('x', {17 << 20}) AS html"
    )
    warc.write_archives(warc.build_response_records(page_df), f"{tmp_path}/out")
    warc.rename_to_warc_gz(spark, f"{tmp_path}/out")
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).endswith(b"x" * (17 << 20) + b"\r\n\r\n")
    sizes_df = warc.read_archives(spark, f"{tmp_path}/out").selectExpr(
        "length(payload)"
    )
    assert sizes_df.collect() == [(17 << 20,)]


def test_streams_binary_payloads_from_gzip_and_rejects_truncated_archive(
    spark, tmp_path
):
    # Synthetic payloads: random bytes interleaved with complete and partial record delimiters.
    rng = random.Random(0)
    delimiters = [b"WARC/1.", b"WWARC/1", b"WAR", b"\r\n\r\n"]
    payloads = [
        b"".join(
            rng.choice(delimiters) + rng.randbytes(rng.randrange(9))
            for _ in range(size)
        )
        for size in range(600)
    ]
    template = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    )
    archive = b"".join(
        gzip.compress(template % (len(payload), payload)) for payload in payloads
    )
    (tmp_path / "whole.warc.gz").write_bytes(archive)
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == payloads
    (tmp_path / "cut.warc.gz").write_bytes(archive[:-500])
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_parses_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    # Synthetic records in the older WARC/1.0 format, plus deliberately corrupted bytes.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.com/\r\n"
        b"content-length: 21\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"
    )
    (record,) = parse_records(warcinfo + response)
    assert (record["target_uri"], record["payload"]) == ("http://example.com/", b"body")
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(response[:-8]))
    (tmp_path / "broken.warc").write_bytes(random.Random(0).randbytes(100))
    with pytest.raises(Exception, match="broken.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()
