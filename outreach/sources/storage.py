"""Helpers for paths, Parquet tables and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

from outreach.functions.sql import identifier
from outreach.session import run_in_parallel

# Restarted jobs rely on Spark's `_SUCCESS` marker to distinguish complete from partial output.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Minimum number of numeric columns for a table to be treated as wide.
_WIDE_TABLE_THRESHOLD = 50

# Tracks the scratch folders created in the innermost `scratch_scope`.
_SCRATCH_SCOPE: ContextVar[TempFolderManager] = ContextVar("scratch_scope")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path`, since a catalog resolves unqualified paths against its warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder `path` contains a `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under `path`, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outreach-"))
    return sc.getCheckpointDir()


class TempFolderManager:
    """Create uniquely named folders and clean up only those created by this instance."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def make(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = _get_fs_and_path(self._spark, folder)
        fs.mkdirs(hadoop_path)
        self._made.add(folder)
        return folder

    def remove(self, keep: Collection[str] = ()) -> None:
        for folder in self._made - set(keep):
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path inside a new folder under `spark.checkpoint.dir`.

    Only that folder is deleted when the enclosing `scratch_scope` exits, or on application exit if
    there is no enclosing scope.
    """
    folder = _SCRATCH_SCOPE.get(TempFolderManager(spark)).make(
        _get_checkpoint_dir(spark), "outreach"
    )
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Save results before it exits."""
    temp_folders = TempFolderManager(spark)
    token = _SCRATCH_SCOPE.set(temp_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        temp_folders.remove()


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for a wide table's numeric columns.

    Dictionary encoding needs a lookup per value, and that many dictionaries do not fit in the CPU
    cache. Zstandard compression makes up for the lost space savings.
    """
    if _count_numeric_fields(rows.schema) < _WIDE_TABLE_THRESHOLD:
        return {}
    string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in string_columns},
    }


def _count_numeric_fields(dtype: DataType) -> int:
    if isinstance(dtype, StructType):
        return sum(_count_numeric_fields(field.dataType) for field in dtype)
    return int(isinstance(dtype, NumericType))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    writer.options(**parquet_options(rows)).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to shared scratch storage so that repeated reads do not recompute it.

    Unlike caching, this survives executor loss, truncates the lineage, and allows column
    pruning.
    """
    return write_table(rows, scratch_path(rows.sparkSession, name), partition_by)


def fingerprint(rows: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(identifier, rows.columns)
    )
    checksum_expr = (
        f"string(coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))), 0))"
    )
    return tuple(rows.selectExpr("count(*)", checksum_expr).first())


def materialize_result(
    spark: SparkSession, name: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch tables."""
    path = scratch_path(spark, name)
    with scratch_scope(spark):
        return write_table(job(), path)


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of a completed write's part files in parallel. Safe to rerun."""

    def rename(path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.rename(
            hadoop_path,
            _get_fs_and_path(spark, path.removesuffix(old_ext) + new_ext)[1],
        ):
            raise OSError(f"Could not rename {path}")

    part_files = glob_paths(spark, f"{folder}/part-*{old_ext}")
    run_in_parallel(spark, (partial(rename, path) for path in part_files))


def write_json(spark: SparkSession, path: str, document: Mapping[str, object]) -> None:
    """Write a small JSON object, such as settings or metrics, to the file at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON object, returning None if the file is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        # A checksummed file system detects a partial write before the JSON parser does.
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def claim_folder(
    spark: SparkSession, folder: str, run_config: Mapping[str, object]
) -> None:
    """Save a resumable run's config in `folder`, or raise if it conflicts with the saved config."""
    saved_config = read_json(spark, f"{folder}/run.json")
    if saved_config is None:
        write_json(spark, f"{folder}/run.json", run_config)
    elif changed_keys := [
        key for key in run_config if run_config[key] != saved_config.get(key)
    ]:
        raise ValueError(
            f"{folder} holds a run with other {changed_keys}; use a new folder"
        )


def write_versioned_json(
    spark: SparkSession, path: str, document: Mapping[str, object]
) -> None:
    """Replace a small JSON object, keeping the previous revision readable if the write fails.

    Writes alternate between two files because not every storage system supports atomic renames.
    """
    revision = _read_latest_revision(spark, path)["revision"] + 1
    write_json(
        spark,
        f"{path}.{revision % 2}.json",
        {"revision": revision, "content": document},
    )


def read_versioned_json(spark: SparkSession, path: str) -> dict | None:
    """Return the document from the last successful `write_versioned_json`, or None."""
    return _read_latest_revision(spark, path)["content"]


def _read_latest_revision(spark: SparkSession, path: str) -> dict:
    revisions = filter(
        None, (read_json(spark, f"{path}.{slot}.json") for slot in (0, 1))
    )
    return max(
        revisions,
        key=lambda doc: doc["revision"],
        default={"revision": -1, "content": None},
    )
