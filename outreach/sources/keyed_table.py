"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from outreach.sources.buckets import sort_by_key_bucket, lookup_by_keys
from outreach.sources.storage import (
    TempFolderManager,
    read_versioned_json,
    write_versioned_json,
    write_table,
)

# A folder is compacted with all newer folders once there are at least this many of them and their
# combined row count reaches its own.
_MAX_DELTA_FOLDERS = 3


class KeyedTable:
    """A merge-on-read table stored as delta folders, where the latest row per `key` wins.

    An upsert writes one folder and commits it by listing it in a small state file, so an
    interrupted upsert leaves the table unchanged. Compaction is size-tiered: a small upsert never
    rewrites a large table, and the number of active folders grows logarithmically with table size.
    Compacted folders are deleted on the next upsert if this instance wrote them. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._written = TempFolderManager(spark)

    def version(self) -> int | None:
        """Return the last committed version, or None if there is none."""
        return self._state().get("version")

    def facts(self) -> dict:
        """Return the table metadata stored by the last `replace`."""
        return self._state().get("facts", {})

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        state = self._state()
        df = self._scan(state)
        return (
            self._latest(df)
            if len(state["folders"]) > 1
            else df.drop("key_bucket", "row_version")
        )

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows whose first key column matches a row in `keys_df`."""
        return self._latest(
            lookup_by_keys(self._scan(self._state()), keys_df, self.key[0])
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert `df`. Return False without writing unless `version` is newer than the table's."""
        return self._store(df, version, self.facts(), on_top=True)

    def replace(
        self, df: DataFrame, version: int, metadata: Mapping[str, object]
    ) -> bool:
        """Like `upsert`, but overwrite the whole table and store `metadata` in the same commit."""
        return self._store(df, version, metadata, on_top=False)

    def _store(
        self, df: DataFrame, version: int, metadata: Mapping, on_top: bool
    ) -> bool:
        state = self._state()
        if state and version <= state["version"]:
            return False
        folders = state.get("folders", [])
        self._written.remove(keep=[f"{self.path}/{name}" for name, _ in folders])
        folders = [*(folders if on_top else ()), self._write(df, version)]
        schema = df.schema.toNullable().toDDL()
        state = {
            "version": version,
            "schema": schema,
            "folders": folders,
            "facts": metadata,
        }
        row_counts = [max(row_count, 1) for _, row_count in folders]
        for start, row_count in enumerate(row_counts[:-_MAX_DELTA_FOLDERS]):
            if sum(row_counts[start + 1 :]) >= row_count:
                compacted_df = self._latest(
                    self._scan({**state, "folders": folders[start:]})
                )
                folders[start:] = [self._write(compacted_df, version)]
                break
        write_versioned_json(self.spark, f"{self.path}/_state", state)
        return True

    def _state(self) -> dict:
        return read_versioned_json(self.spark, f"{self.path}/_state") or {}

    def _write(self, df: DataFrame, version: int) -> tuple[str, int]:
        """Write `df` to a new folder and return the folder name and row count."""
        folder = self._written.make(self.path, f"version{version}")
        versioned_df = sort_by_key_bucket(
            df.selectExpr("*", f"{version}L AS row_version"), self.key[0]
        )
        return folder.rpartition("/")[2], write_table(versioned_df, folder).count()

    def _scan(self, state: dict) -> DataFrame:
        if not state:
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet")
        reader = self.spark.read.schema(
            f"{state['schema']}, row_version bigint, key_bucket int"
        )
        return reader.parquet(*(f"{self.path}/{name}" for name, _ in state["folders"]))

    def _latest(self, df: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(self.key)} ORDER BY row_version DESC"
        ranked_df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS row_age")
        return ranked_df.filter("row_age = 1").drop(
            "row_age", "row_version", "key_bucket"
        )
