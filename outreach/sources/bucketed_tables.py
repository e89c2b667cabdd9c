"""Bucketed catalog tables for shuffle-free joins and point lookups without a full scan.

All tables in a set share the same bucketing, with one file per bucket sorted by the key, so Spark
joins them bucket by bucket. A point lookup opens one file per table, where a Bloom filter rules
out missing keys and the page index locates the page containing a matching key.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import identifier
from outreach.session import run_in_parallel
from outreach.sources.releases import Release, get_current_release, new_release
from outreach.sources.storage import absolute_path, fingerprint, parquet_options

_MIN_BUCKETS = 8
_MAX_BUCKETS = 1 << 16
_BUCKET_ROWS = 500_000
_PAGE_ROWS = 1_000
# Table comment prefix that marks a table as ours and safe to replace. The release name follows it.
_OWNER_COMMENT_PREFIX = "Published by outreach as "


@dataclass(frozen=True)
class BucketedTables:
    """A set of tables stored in `folder` and registered as `<prefix>_<name>` in the catalog.

    The prefix may include a database, as in `sales.mart`. The directory is the source of truth for
    what is published, so any session can `open` the tables, with or without a shared metastore.
    """

    spark: SparkSession
    folder: str
    prefix: str
    key: str = "customer_id"

    def is_published(self) -> bool:
        return get_current_release(self.spark, self.folder) is not None

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish `tables` as a new release unless the contents are unchanged, then `open` them.

        The inputs are read twice, so they should be materialized. The previous release remains
        current until all tables are written.
        """
        fingerprints = run_in_parallel(
            self.spark, (partial(fingerprint, df) for df in tables.values())
        )
        table_metadata = {
            name: {
                "schema": df.schema.toNullable().toDDL(),
                "n_rows": n_rows,
                "digest": digest,
            }
            for (name, df), (n_rows, digest) in zip(tables.items(), fingerprints)
        }
        current_release = get_current_release(self.spark, self.folder)
        if current_release is None or current_release.facts["tables"] != table_metadata:
            target_buckets = (
                1
                << (
                    max(n_rows for n_rows, _ in fingerprints) // _BUCKET_ROWS
                ).bit_length()
            )
            n_buckets = min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
            with new_release(self.spark, self.folder) as release:
                release.facts.update(tables=table_metadata, n_buckets=n_buckets)
                run_in_parallel(
                    self.spark,
                    (partial(self._write, release, *t) for t in tables.items()),
                )
        return self.open()

    def open(self) -> dict[str, DataFrame]:
        """Return the published tables, creating or updating their catalog entries as needed."""
        release = get_current_release(self.spark, self.folder)
        if release is None:
            raise FileNotFoundError(
                f"No tables have been published in {self.folder} yet"
            )
        return {name: self._register(release, name) for name in release.facts["tables"]}

    def _write(self, release: Release, name: str, df: DataFrame) -> None:
        n_buckets = release.facts["n_buckets"]
        n_rows = release.facts["tables"][name]["n_rows"]
        options = {
            **parquet_options(df),
            "path": absolute_path(self.spark, f"{release.path}/{name}"),
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            f"parquet.bloom.filter.expected.ndv#{self.key}": math.ceil(
                (n_rows + 1) / n_buckets
            ),
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        staging_table = self._catalog_name(f"{name}_{uuid.uuid4().hex}")
        writer = (
            df.repartition(n_buckets, self.key)
            .write.format("parquet")
            .options(**options)
        )
        writer.bucketBy(n_buckets, self.key).sortBy(self.key).saveAsTable(staging_table)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _register(self, release: Release, name: str) -> DataFrame:
        table = self._catalog_name(name)
        comment = _OWNER_COMMENT_PREFIX + release.path.rpartition("/")[2]
        if self.spark.catalog.tableExists(table):
            existing = self.spark.catalog.getTable(table)
            if existing.description == comment:
                return self.spark.table(table)
            if existing.tableType != "EXTERNAL" or not (
                existing.description or ""
            ).startswith(_OWNER_COMMENT_PREFIX):
                raise ValueError(
                    f"The name {table} is taken by another table; use another prefix"
                )
            self.spark.sql(f"DROP TABLE {table}")
        location = re.sub(
            r"(['\\])", r"\\\1", absolute_path(self.spark, f"{release.path}/{name}")
        )
        self.spark.sql(
            f"""CREATE TABLE {table} ({release.facts["tables"][name]["schema"]}) USING parquet
            CLUSTERED BY ({identifier(self.key)}) SORTED BY ({identifier(self.key)})
            INTO {release.facts["n_buckets"]} BUCKETS COMMENT '{comment}' LOCATION '{location}'"""
        )
        return self.spark.table(table)

    def _catalog_name(self, name: str) -> str:
        return ".".join(map(identifier, f"{self.prefix}_{name}".split(".")))
