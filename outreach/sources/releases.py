"""Atomic table publishing: readers see the previous version until a new one is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outreach.sources.storage import (
    TempFolderManager,
    read_versioned_json,
    write_versioned_json,
)


@dataclass(frozen=True)
class Release:
    """The path of one table version and its publisher's metadata, such as the table's shape."""

    path: str
    facts: dict


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Stage a new release in `folder` and make it current if the block exits without an error.

    On failure, only the staged release is deleted. Earlier releases are kept for existing readers.
    """
    temp_folders = TempFolderManager(spark)
    release = Release(temp_folders.make(folder, "release"), {})
    try:
        yield release
    except BaseException:
        temp_folders.remove()
        raise
    manifest = {"name": release.path.rpartition("/")[2], "facts": release.facts}
    write_versioned_json(spark, f"{folder}/_current", manifest)


def get_current_release(spark: SparkSession, folder: str) -> Release | None:
    manifest = read_versioned_json(spark, f"{folder}/_current")
    return manifest and Release(f"{folder}/{manifest['name']}", manifest["facts"])


def get_release_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current release in `folder`."""
    release = get_current_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"Nothing has been released in {folder} yet")
    return release.path


def read_release(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current release in `folder` as a Parquet table."""
    return spark.read.parquet(get_release_path(spark, folder))
