"""Read and write WARC archives, replacing duplicate payloads with revisit records.

    write_archives(deduplicate(build_response_records(pages)), path)
    resolve_revisits(read_archives(spark, path))

All steps exchange DataFrames with the columns of `RECORD_SCHEMA`, so existing archives can also be
read, deduplicated and rewritten. An empty input produces no archives and no records, and a page is
never split across records or archives, regardless of its size.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outreach.functions.sql import aggregate, identifier, literal
from outreach.llm.warc_format import format_record, parse_records
from outreach.operators.joins import is_broadcastable, join_salted
from outreach.sources import storage
from outreach.sources.storage import materialize

# `payload_digest` is the hex SHA-1 of the full payload. `payload` is null for revisit records.
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "refers_to_uri": pa.string(),
        "refers_to_date": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_START = b"WARC/1."
# Written before any archive, so that readers can detect an interrupted write.
_START_MARKER_FILE = "_archives.json"


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each row of `page_id`, `url` and `html`.

    `captured_at` defaults to the current time. Null html becomes an empty payload, a null url
    becomes `about:blank`, and a null id stays null.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"{literal(date)} AS date",
        "coalesce(string(url), 'about:blank') AS target_uri",
        "binary(coalesce(string(html), '')) AS payload",
    )
    return captures.selectExpr(
        "*",
        "'response' AS record_type",
        f"{_record_id_expr('page_id, date, target_uri, xxhash64(payload)')} AS record_id",
        "sha1(payload) AS payload_digest",
        *(f"string(NULL) AS refers_to_{suffix}" for suffix in ("id", "uri", "date")),
        f"binary(format_string({literal(_HTTP_HEADERS)}, length(payload))) AS http_headers",
    ).select(*RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_payload_bytes: int = 1000) -> DataFrame:
    """Keep one response per distinct payload and convert its duplicates to revisit records.

    The response with the highest `page_id` is kept, with ties broken by latest date; null ids rank
    lowest. Exact copies of that record are also kept. Payloads under `min_payload_bytes` are too
    small to benefit and are left as is. Only headers are shuffled by digest. The originals are then
    joined back with a broadcast join if their measured size allows, or a salted join otherwise.
    """
    records = records.select(*RECORD_SCHEMA.names)
    capture_expr = "struct(page_id, date, record_id, target_uri)"
    is_eligible = f"record_type = 'response' AND length(payload) >= {min_payload_bytes}"
    headers = records.selectExpr(
        "payload_digest",
        "record_id",
        f"if({is_eligible}, {capture_expr}, NULL) AS capture",
    )
    headers = materialize(headers, "headers")
    originals = aggregate(
        headers, ["payload_digest"], "max(capture) AS original", "count(*) AS n"
    )
    originals = originals.where("n > 1 AND original IS NOT NULL").drop("n")
    originals = materialize(originals, "originals")
    if is_broadcastable(originals):
        joined = records.join(F.broadcast(originals), "payload_digest", "left")
    else:
        joined = join_salted(
            records, originals, ["payload_digest"], "record_id", "left", headers
        )
    revisit_exprs = {
        "record_type": "'revisit'",
        "record_id": _record_id_expr("record_id, original.record_id"),
        "refers_to_id": "original.record_id",
        "refers_to_uri": "original.target_uri",
        "refers_to_date": "original.date",
        "payload": "NULL",
    }
    updated_columns = {
        name: F.expr(f"if(record_id != original.record_id, {value}, {name})")
        for name, value in revisit_exprs.items()
    }
    return joined.withColumns(updated_columns).select(*RECORD_SCHEMA.names)


def resolve_revisits(
    records: DataFrame, restore: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `restore` columns from the response that it refers to.

    Also adds that response's page id as `original_page_id`. If the response is missing, all of
    these columns are null.
    """
    records = records.drop("original_page_id")
    restore_columns = list(map(identifier, restore))
    is_revisit = F.expr("record_type <=> 'revisit'")
    originals = records.where(~is_revisit).selectExpr(
        "record_id AS refers_to_id", "page_id AS original_page_id", *restore_columns
    )
    originals = originals.dropDuplicates(["refers_to_id"])
    revisits = records.where(is_revisit).drop(*restore)
    revisits = revisits.selectExpr("refers_to_id", "struct(*) AS own")
    resolved = join_salted(
        revisits, originals, ["refers_to_id"], "own.record_id", "left"
    )
    resolved = resolved.selectExpr("own.*", "original_page_id", *restore_columns)
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def write_archives(
    records: DataFrame, path: str, archive_bytes: int = 32 << 20
) -> None:
    """Write archives of up to roughly `archive_bytes`, with one gzip member per record.

    `path` must not already exist. Files are written with Spark's text writer, so any file system
    is supported, task retries leave no duplicates, and the commit is the last step. That writer
    gives the files a `.txt` extension; see `rename_to_warc_gz`. Spaces and control characters in
    header values are percent-encoded.
    """
    if storage.exists(records.sparkSession, path):
        raise FileExistsError(f"{path} exists already")
    storage.write_json(
        records.sparkSession, f"{path}/{_START_MARKER_FILE}", {"format": "warc.gz"}
    )
    archives = records.select(*RECORD_SCHEMA.names).mapInArrow(
        lambda batches: _build_archives(batches, archive_bytes), "archive binary"
    )
    writer = archives.selectExpr("string(archive)").write.mode("append")
    writer = writer.options(maxRecordsPerFile=1, **storage.SUCCESS_MARKER_OPTIONS)
    writer.text(path, compression="none", lineSep="\0")


def rename_to_warc_gz(spark: SparkSession, path: str) -> None:
    """Rename written archives to `.warc.gz` for tools that rely on the file extension.

    `read_archives` accepts both extensions, so this is safe to interrupt and rerun.
    """
    storage.change_extension(spark, path, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from `.warc`, `.warc.gz` and `write_archives` files.

    `.warc.gz` files are streamed and can be any size. Other files are loaded fully into memory and
    must be under 2 GB. A corrupt file or an incompletely written directory fails the job with an
    error that names it.
    """
    markers = storage.glob_paths(spark, f"{path}/{_START_MARKER_FILE}")
    output_dirs = [
        marker.removesuffix(f"/{_START_MARKER_FILE}")
        for marker in markers
        if marker.endswith(_START_MARKER_FILE)
    ]
    if incomplete_dirs := [
        directory
        for directory in output_dirs
        if not storage.is_write_complete(spark, directory)
    ]:
        raise ValueError(
            f"The archives in {incomplete_dirs[0]} were not written to the end"
        )
    # The text reader decompresses a file sequentially and splits it at every record delimiter.
    # Payloads can contain those bytes too, so the parser rejoins the chunks and uses Content-Length.
    chunks = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    files = chunks.selectExpr("_metadata.file_path AS path", "binary(value) AS content")
    for directories, pattern in (([path], "*.warc"), (output_dirs, "part-*.txt")):
        if directories:
            binary_files = (
                spark.read.format("binaryFile")
                .option("pathGlobFilter", pattern)
                .load(directories)
            )
            files = files.union(binary_files.select("path", "content"))
    return files.mapInArrow(_parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _record_id_expr(fields: str) -> str:
    """Return SQL for a name-based UUID, which keeps record ids stable across task retries."""
    pattern = "'^(.{8})(.{4}).(.{3}).(.{3})(.{12})$'"
    return f"regexp_replace(md5(concat_ws('|', {fields})), {pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _build_archives(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_batch(archive: bytearray) -> pa.RecordBatch:
        # The text writer appends a zero byte as the line separator, so drop the archive's last byte
        # (the high byte of the gzip size field). If it is non-zero, append an empty member first.
        if archive[-1]:
            archive += gzip.compress(b"", mtime=0)
        return pa.record_batch(
            {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
        )

    archive = bytearray()
    for chunk in (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    ):
        for record in chunk.to_pylist():
            archive += gzip.compress(format_record(record), compresslevel=3, mtime=0)
            if len(archive) >= max_bytes:
                yield to_batch(archive)
                archive = bytearray()
    if archive:
        yield to_batch(archive)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            (_RECORD_START if index else b"") + content.as_py()
            for index, (_, content) in enumerate(file_rows)
        )
        try:
            for record in parse_records(chunks):
                records.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
