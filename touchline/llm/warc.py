"""Read and write web pages as WARC archives.

Output is byte-for-byte deterministic regardless of input partitioning: shards are page id ranges
whose bounds depend only on the data, and record ids, dates and digests are deterministic. Tasks
write each file under a temporary name and rename it on completion, so retries are idempotent. The
manifest is written last, and only the files it lists are read.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.errors import InputError
from touchline.llm.corpus import read_corpus, limit_arrow_batch_size
from touchline.llm.warc_records import (
    build_info_record,
    build_page_record,
    read_records,
)
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.folders import to_arrow_uri, list_committed_parts, write_part

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_BUFFER_BYTES = 4 * 2**20
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)
# Hex string that sorts by page id, with a hash of the row as a tie-breaker.
_SORT_KEY = """concat(
    lpad(hex(nvl(page_id ^ shiftleft(1L, 63), 0)), 16, '0'),
    lpad(hex(xxhash64(page_id, isnull(url), url, payload)), 16, '0')
)"""


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 16 * 2**20,
    max_shards: int = 20_000,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) in `folder` and return the manifest.

    Records are sorted by id and gzipped individually. Files roll over once their compressed size
    reaches `file_bytes`. Shards hold about `shard_bytes` of pages, or more if the shard count would
    exceed `max_shards`. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the largest id is the response and the others are revisits of it. Payloads are shuffled once.

    Null html becomes an empty payload, and pages are never truncated. A null url or id is read
    back as null, and null ids sort first. Each duplicate row gets its own record, and rows that
    tie for the largest id are all responses. Empty input produces an empty manifest. Extra columns
    are ignored. Raises `InputError` if `folder` already contains a manifest.
    """
    spark = pages.sparkSession
    if list_committed_parts(spark, folder):
        raise InputError(f"{folder} already holds an archive")
    limit_arrow_batch_size(spark)
    keyed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(nvl(html, '')) AS payload",
    ).withColumn("key", expr(_SORT_KEY))
    metadata = keyed_pages.withColumns(
        {"size": length("payload"), "digest": sha2("payload", 256)}
    )
    metadata = materialize(metadata.drop("payload"), "warc-outline")
    bounds = _compute_shard_bounds(metadata, shard_bytes, max_shards)

    # Each revisit marker sorts immediately before its page, which avoids a join.
    revisit_markers = _find_revisits(metadata.where(col("size") >= min_revisit_bytes))
    manifest = (
        keyed_pages.unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("shard", _assign_shard("key", bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", isnull("original"))
        .mapInArrow(
            partial(_write_shards, to_arrow_uri(spark, folder), date, file_bytes),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    write_part(manifest, folder, "manifest")
    return read_manifest(spark, folder)


def _compute_shard_bounds(
    metadata: DataFrame, shard_bytes: int, max_shards: int
) -> np.ndarray:
    """Compute range partition bounds from a hash-based key sample weighted by record size.

    Spark's range partitioner samples randomly, so its bounds would vary between runs. About
    sixteen keys per shard are collected to the driver, so `max_shards` limits the sample size.
    """
    weight = col("size") + lit(_HEADER_BYTES).cast("long")
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 0
    interval = max(1, max(shard_bytes, total_bytes // max_shards) // _SAMPLES_PER_SHARD)
    sampled_pages = metadata.where(pmod(xxhash64("key"), lit(interval)) < weight)
    sample = sorted(
        sampled_pages.select("key", greatest(weight, lit(interval)))
        .distinct()
        .collect()
    )
    shard_ids = np.cumsum([size for _, size in sample]) // (
        interval * _SAMPLES_PER_SHARD
    )
    return np.array([key for key, _ in sample], "S")[1:][np.diff(shard_ids) > 0]


def _assign_shard(key_col: str, bounds: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_shard(keys: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(
            bounds, keys.to_numpy(zero_copy_only=False).astype("S"), "right"
        )
        return pa.array(shard_ids, pa.int32())

    return find_shard(key_col)


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return the `key` of each page with a duplicate payload, and the `original` it refers to."""
    latest = F.max(struct("page_id", "key", "url")).alias("original")
    originals = (
        metadata.groupBy("digest").agg(latest, count("*").alias("n")).where("n > 1")
    )
    duplicates = lookup_join(metadata, originals, ["digest"], "inner")
    return (
        duplicates.where("NOT page_id <=> original.page_id")
        .select("key", "original")
        .distinct()
    )


def _write_shards(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for shard, records in groupby(_serialize_records(batches, date), itemgetter(0)):
        filesystem.create_dir(folder)
        members = map(itemgetter(1), records)
        for file_index, first_member in enumerate(members):
            file_name = f"part-{shard:05d}-{file_index:05d}.warc.gz"
            content = chain(
                [build_info_record(file_name, date) + first_member], members
            )
            entry = _write_file(filesystem, folder, file_name, content, file_bytes)
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _serialize_records(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[int, bytes]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("key")):
        first_row = next(group)
        original = first_row["original"]
        for duplicate_index, page in enumerate(
            group if original else chain([first_row], group)
        ):
            yield page["shard"], build_page_record(
                page, original, duplicate_index, date
            )


def _write_file(
    filesystem: FileSystem,
    folder: str,
    file_name: str,
    members: Iterator[bytes],
    file_bytes: int,
) -> dict:
    """Write gzip members until `file_bytes` is reached, commit the file and return its manifest entry."""
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    n_records = 0
    n_bytes = 0
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for member in members:
            file.write(member)
            checksum.update(member)
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
            if n_bytes >= file_bytes:
                break
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return dict(
        file=file_name,
        n_records=n_records,
        n_bytes=n_bytes,
        sha256=checksum.hexdigest(),
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive: `file`, `n_records`, `n_bytes` and `sha256`."""
    parts = list_committed_parts(spark, folder)
    if not parts:
        raise InputError(f"{folder} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{parts[0]}"
    )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read an archive as one row per response or revisit, streaming each file in a single task.

    A revisit has the size and digest of the full payload, but a null `payload`. The read fails on
    a digest mismatch or if a file's record count differs from the manifest.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )
    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_files, to_arrow_uri(spark, folder), schema),
        from_arrow_schema(schema),
    )


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, batch_bytes, n_records = [], 0, 0
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", "gzip"
        ) as stream:
            for record in read_records(io.BufferedReader(stream, _BUFFER_BYTES)):
                rows.append(record | {"file": entry["file"]})
                batch_bytes, n_records = (
                    batch_bytes + record["payload_bytes"] + _HEADER_BYTES,
                    n_records + 1,
                )
                if batch_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} of {entry['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored web pages, read them back and return each record's metadata."""
    folder = new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
