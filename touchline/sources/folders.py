"""Folder utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from touchline.errors import InputError

SUCCESS_MARKER_OPTION = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    filesystem, target = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return filesystem.globStatus(target) or []


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow resolves to the same location."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    return quote(filesystem.makeQualified(target).toString(), safe=":/@").replace(
        "s3a:", "s3:", 1
    )


def has_existing_output(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a previous output. Raise `InputError` for other content."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    has_content = (
        filesystem.exists(target) and filesystem.listStatusIterator(target).hasNext()
    )
    if has_content and not _glob(spark, path, "_{SUCCESS,temporary}"):
        raise InputError(
            f"{path} holds something other than an earlier output; not replacing it"
        )
    return has_content


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split `path` into its fully qualified parent and its base name."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    target = filesystem.makeQualified(target)
    if target.isRoot():
        raise InputError(f"{path} is the root of its file system; name a folder in it")
    return target.getParent().toString(), target.getName()


def folder_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new or empty folder. It deletes nothing and writes `_SUCCESS`."""
    return df.write.mode("append").option(*SUCCESS_MARKER_OPTION)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(target)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    filesystem.create(target, False).close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename `path` to `destination`, which must not exist. Do nothing if `path` is missing."""
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, destination)
    if filesystem.exists(source):
        filesystem.mkdirs(target.getParent())
        if filesystem.exists(target) or not filesystem.rename(source, target):
            raise OSError(f"cannot rename {path} to {destination}")


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the newly written part files in `folder`."""
    for part in _glob(spark, folder, f"part-*{old_ext}"):
        filesystem, target = _resolve_hadoop_path(
            spark, part.getPath().toString().removesuffix(old_ext) + new_ext
        )
        filesystem.rename(part.getPath(), target)


def write_part(
    df: DataFrame, parent: str, prefix: str, partition_by: Sequence[str] = ()
) -> str:
    """Write `df` to a new folder under `parent`, listed by `list_committed_parts` once complete."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    df.write.option(*SUCCESS_MARKER_OPTION).parquet(
        f"{parent}/{name}", partitionBy=list(partition_by)
    )
    return name


def read_parts(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def list_committed_parts(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders under `parent` that have a `_SUCCESS` marker."""
    markers = _glob(spark, parent, "*/_SUCCESS")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def has_part_files(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a part file. Listing stops at the first match."""
    filesystem, target = _resolve_hadoop_path(spark, folder)
    entries = filesystem.listStatusIterator(target)
    while entries.hasNext():
        if entries.next().getPath().getName().startswith("part-"):
            return True
    return False


def list_subfolders(
    spark: SparkSession, folder: str, pattern: str = "*=*"
) -> list[str]:
    """Return the names of the entries matching `pattern` (partition folders by default)."""
    return [entry.getPath().getName() for entry in _glob(spark, folder, pattern)]
