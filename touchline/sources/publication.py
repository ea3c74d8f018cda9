"""All-or-nothing replacement of multiple output folders."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from touchline.sources.folders import (
    list_committed_parts,
    has_existing_output,
    make_folder,
    make_marker,
    move,
    split_path,
    list_subfolders,
)

log = logging.getLogger(__name__)

_JOURNAL_DIR = "_publications"
_SINGLE_OUTPUT_PREFIX = "only-"


class Publication:
    """Stages a run's outputs and commits them when the `with` block exits without an error.

    Existing outputs are untouched until then. A single marker file commits the publication, and
    the staged folders are then renamed into place. If the job fails during the renames, the next
    publication or `finish_publication` completes them, so old and new outputs never stay mixed.

    Nothing is deleted: replaced outputs and those of failed runs remain under `_publications`,
    which can be cleaned up after a successful run. Concurrent runs must not share an output folder.
    """

    def __init__(self, spark: SparkSession, output: str, journal: str = _JOURNAL_DIR):
        self.spark = spark
        self.output = output.rstrip("/")
        self._journal = journal
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        commits = list_committed_parts(spark, f"{self.output}/{journal}")
        sequence_number = int(commits[-1].split("-")[0]) + 1 if commits else 0
        self._folder = f"{self.output}/{journal}/{sequence_number:010d}-{run_id}"

    def __enter__(self) -> "Publication":
        _replay_journal(self.spark, self.output, self._journal)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            make_marker(self.spark, f"{self._folder}/_SUCCESS")
            _replay_journal(self.spark, self.output, self._journal)

    def stage(self, name: str) -> str:
        """Return the staging path for `name`. Raise if its destination holds unrelated content."""
        has_existing_output(self.spark, f"{self.output}/{name}")
        return f"{self._folder}/new/{name}"

    def withdraw(self, name: str) -> None:
        """Stage an empty folder to clear any stale output `name` that this run does not produce."""
        if has_existing_output(self.spark, f"{self.output}/{name}"):
            make_folder(self.spark, self.stage(name))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the write location for the single output `path`. Raise if it holds unrelated content.

    The first write goes directly to `path`. Later writes use a `Publication`, so the previous
    output survives a failure and can be an input to its replacement. Each output has its own
    journal, so jobs can concurrently replace different outputs in the same folder.
    """
    parent, name = split_path(spark, path)
    journal = f"{_JOURNAL_DIR}/{_SINGLE_OUTPUT_PREFIX}{name}"
    _replay_journal(spark, parent.rstrip("/"), journal)
    if has_existing_output(spark, path):
        with Publication(spark, parent, journal) as publication:
            yield publication.stage(name)
    else:
        yield path


def finish_publication(spark: SparkSession, output: str) -> None:
    """Complete any pending renames from the latest committed publications under `output`."""
    _replay_journal(spark, output, _JOURNAL_DIR)
    for journal_name in list_subfolders(
        spark, f"{output}/{_JOURNAL_DIR}", f"{_SINGLE_OUTPUT_PREFIX}*"
    ):
        _replay_journal(spark, output, f"{_JOURNAL_DIR}/{journal_name}")


def _replay_journal(spark: SparkSession, output: str, journal: str) -> None:
    for latest_commit in list_committed_parts(spark, f"{output}/{journal}")[-1:]:
        folder = f"{output}/{journal}/{latest_commit}"
        for name in list_subfolders(spark, f"{folder}/new", "*"):
            move(
                spark,
                f"{output}/{name}",
                f"{folder}/replaced/{name}-{uuid.uuid4().hex}",
            )
            move(spark, f"{folder}/new/{name}", f"{output}/{name}")
            log.info("Published %s/%s", output, name)
