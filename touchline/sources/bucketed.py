"""A hash-bucketed table whose upserts read and rewrite only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.sources.folders import (
    list_committed_parts,
    read_parts,
    list_subfolders,
    write_part,
)


class BucketedTable:
    """A table with a unique `key`, hash-partitioned into `n_buckets` by the first key column.

    Each upsert writes whole buckets to a new version directory, which becomes visible on commit.
    Each bucket is read from the latest version that contains it. Concurrent writers are not
    supported, and the bucket count is fixed by the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], n_buckets: int
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.n_buckets = n_buckets

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_committed_parts(self.spark, self.path))

    def read_buckets(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in `df` hash to, using the schema of `df`."""
        versions = list_committed_parts(self.spark, self.path)
        return self._read(df, self._touched(df, versions), versions)

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Upsert rows by key and return the affected buckets. Evaluates `updates` three times."""
        versions = list_committed_parts(self.spark, self.path)
        version_number, n_buckets = self._last_write(versions)
        affected_buckets = self._touched(updates, versions)
        existing = self._read(updates, affected_buckets, versions)
        merged = existing.join(updates, self.key, "left_anti").unionByName(updates)
        bucketed = merged.select("*", self._bucket(versions)).hint(
            "rebalance", "bucket"
        )
        new_version = write_part(
            bucketed, self.path, f"{version_number + 1:010d}-{n_buckets}", ["bucket"]
        )
        return self._read(updates, affected_buckets, [new_version])

    def _last_write(self, versions: Sequence[str]) -> tuple[int, ...]:
        """Return the latest version number and the bucket count it was written with."""
        return (
            tuple(map(int, versions[-1].split("-")[:2]))
            if versions
            else (-1, self.n_buckets)
        )

    def _bucket(self, versions: Sequence[str]) -> Column:
        _, n_buckets = self._last_write(versions)
        return pmod(xxhash64(self.key[0]), lit(n_buckets)).alias("bucket")

    def _touched(self, df: DataFrame, versions: Sequence[str]) -> list[str]:
        buckets = df.select(self._bucket(versions)).distinct().collect()
        return [f"bucket={row.bucket}" for row in buckets]

    def _read(
        self, template_df: DataFrame, buckets: Sequence[str], versions: Sequence[str]
    ) -> DataFrame:
        schema = template_df.schema.toNullable().toDDL()
        return read_parts(self.spark, schema, self._latest(buckets, versions))

    def _latest(self, buckets: Sequence[str], versions: Sequence[str]) -> list[str]:
        remaining, paths = set(buckets), []
        for version in reversed(versions):
            if not remaining:
                break
            found = remaining.intersection(
                list_subfolders(self.spark, f"{self.path}/{version}")
            )
            paths += [f"{self.path}/{version}/{bucket}" for bucket in found]
            remaining -= found
        return paths
