"""Versioned Parquet tables with upserts and atomic commits."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from touchline.errors import InputError
from touchline.functions.text import sql_string_literal
from touchline.operators.joins import lookup_join
from touchline.sources.folders import (
    SUCCESS_MARKER_OPTION,
    list_committed_parts,
    has_part_files,
    list_subfolders,
    write_part,
)
from touchline.sources.tables import ROWS_PER_GROUP, bloom_filter_options


class VersionedTable:
    """A keyed merge-on-read table, stored as a full snapshot plus subsequent deltas.

    Each write creates a folder that is visible only once committed, so an interruption leaves
    either the old or the new table. A merge writes only the changed keys; after `max_changes`
    merges, the deltas are compacted into a new snapshot. Later versions may add columns. Nothing is
    deleted, but folders older than the latest snapshot can be cleaned up. Concurrent writers are
    not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_changes = max_changes
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open a table, inferring its key columns from the latest version's folder name."""
        versions = list_committed_parts(spark, path)
        return cls(spark, path, versions[-1].split("-")[2:-1] if versions else ())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the result."""
        versions = self._live_versions()
        if not versions:
            raise InputError(f"there is no table at {self.path}")
        snapshot = self._scan(versions[:1])
        if len(versions) == 1:
            return snapshot
        changes = self._scan(versions[1:])
        changed_keys = changes.select(*self.key).distinct()
        if len(versions) > 2:
            folder = expr("split_part(_metadata.file_path, '/', -2)")
            changes = changes.withColumn(
                "_version", substring_index(folder, "-", 1).cast("long")
            )
            latest_versions = changes.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            changes = lookup_join(
                changes, latest_versions, [*self.key, "_version"], "left_semi"
            ).drop("_version")
        unchanged = lookup_join(snapshot, changed_keys, self.key, "left_anti")
        return unchanged.unionByName(changes, allowMissingColumns=True)

    def next_number(self) -> int:
        """Return the next version number, which increases monotonically."""
        versions = self._live_versions()
        return int(versions[-1].split("-")[0]) + 1 if versions else 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        self._write(df, "full")

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, replacing all stored rows for each of its keys, and return the rows written.

        Keys must not be null.
        """
        versions = self._live_versions()
        new_version = self._write(df, "changes" if versions else "full")
        if len(versions) >= self.max_changes:
            self.replace(self.read())
        return self._scan([new_version])

    def _versions(self) -> list[str]:
        return list_committed_parts(self.spark, self.path)

    def _live_versions(self) -> list[str]:
        versions = self._versions()
        snapshot_index = max(
            (i for i, name in enumerate(versions) if "-full-" in name), default=0
        )
        return versions[snapshot_index:]

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", "true")
        schemas = {self._written_schemas.get(version) for version in versions}
        if len(schemas) == 1 and None not in schemas:
            reader = reader.schema(*schemas)
        return reader.parquet(*(f"{self.path}/{version}" for version in versions))

    def _write(self, df: DataFrame, kind: str) -> str:
        version = self._save(
            df, "-".join([f"{self.next_number():010d}", kind, *self.key])
        )
        self._written_schemas[version] = df.schema
        return version

    def _save(self, df: DataFrame, prefix: str) -> str:
        return write_part(df, self.path, prefix)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class ClusteredTable(VersionedTable):
    """A bucketed `VersionedTable` of large rows, one per `key`, that never shuffles stored rows.

    Each version is bucketed and sorted by the key, with Bloom filters on it. Reads, joins and
    compaction shuffle only keys. The bucket count is fixed by the first write and defaults to the
    session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        n_buckets: int | None = None,
        rows_per_group: int = ROWS_PER_GROUP,
    ):
        existing_counts = [
            name.removeprefix("buckets=")
            for name in list_subfolders(spark, path, "buckets=*")
        ]
        requested_count = n_buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.n_buckets = int(existing_counts[0] if existing_counts else requested_count)
        self._options = bloom_filter_options(key, rows_per_group)
        super().__init__(spark, f"{path}/buckets={self.n_buckets}", [key])

    def read(self) -> DataFrame:
        return union_all(self._current_parts())

    def merge(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the buckets, deduplicate it by key and upsert it."""
        row_number = F.row_number().over(Window.partitionBy(self.key).orderBy(self.key))
        repartitioned = df.repartition(self.n_buckets, *self.key).withColumn(
            "_copy", row_number
        )
        return super().merge(repartitioned.where("_copy = 1").drop("_copy"))

    def join(self, lookup_df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Join the current rows, without shuffling them, to a narrow table with one row per key."""
        return union_all(
            [self._join(part, lookup_df, how) for part in self._current_parts()]
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Use a shuffle hash join, because a sort-merge join would sort the large rows."""
        repartitioned = lookup_df.repartition(self.n_buckets, *self.key)
        return df.join(repartitioned.hint("shuffle_hash"), self.key, how)

    def _versions(self) -> list[str]:
        """List non-empty versions. An empty bucketed write leaves no file to read a schema from."""
        committed = super()._versions()
        return [
            name
            for name in committed
            if has_part_files(self.spark, f"{self.path}/{name}")
        ]

    def _current_parts(self) -> list[DataFrame]:
        """Return one DataFrame per live version, excluding rows superseded by later versions."""
        parts = [self._scan([version]) for version in self._live_versions()]
        if not parts:
            raise InputError(f"there is no table at {self.path}")
        keys = [part.select(self.key) for part in parts]
        older_parts = [
            self._join(part, union_all(keys[i + 1 :]), "left_anti")
            for i, part in enumerate(parts[:-1])
        ]
        return [*older_parts, parts[-1]]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external one keeps its files.
        """
        name = f"touchline_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        (version,), (key,) = versions, self.key
        schema_ddl = super()._scan(versions).schema.toDDL()
        with self._catalog_entry() as name:
            self.spark.sql(f"""CREATE TABLE {name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS
                    LOCATION {sql_string_literal(f"{self.path}/{version}")}""")
            return self.spark.table(name)

    def _save(self, df: DataFrame, prefix: str) -> str:
        version, (key,) = f"{prefix}-{uuid.uuid4().hex}", self.key
        writer = df.write.bucketBy(self.n_buckets, key).sortBy(key)
        writer = writer.option(*SUCCESS_MARKER_OPTION).options(**self._options)
        with self._catalog_entry() as name:
            writer.saveAsTable(name, "parquet", path=f"{self.path}/{version}")
        return version
