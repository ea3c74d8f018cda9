"""Ingestion of saved pages from a folder with one HTML file per page."""

from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.operators.partitions import spread
from touchline.sources.folders import to_arrow_uri
from touchline.sources.tables import bloom_filter_options, require_columns, write_table


def read_html_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Read the HTML file for each row of a listing with `file_name`, `page_id` and `url`.

    `html` is the full file content. `status` is 'loaded', 'empty', 'missing' or 'unreadable' (a
    folder, or a file that cannot be opened). The listing is distributed across executors, which
    open the files directly. This avoids listing millions of files on the driver and shuffling
    their content, and unlike Spark's file sources it distinguishes empty files from missing ones.
    File names that use path traversal (`..`) are treated as missing.
    """
    require_columns(listing, ("file_name", "page_id", "url"), "the listing")
    folder_uri = to_arrow_uri(listing.sparkSession, folder)

    @arrow_udf("struct<html string, status string>")
    def read_files(names: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)

        def read_file(name: str | None) -> tuple[str | None, str]:
            if not name or ".." in PurePosixPath(name).parts:
                return None, "missing"
            try:
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    html = file.read().decode("utf-8", errors="replace")
            except FileNotFoundError:
                return None, "missing"
            except (OSError, pa.ArrowInvalid):
                return None, "unreadable"
            return html, "loaded" if html else "empty"

        result_type = pa.struct({"html": pa.string(), "status": pa.string()})
        return pa.array([read_file(name) for name in names.to_pylist()], result_type)

    return (
        spread(listing.drop("html", "status"), "page_id")
        .withColumn("_file", read_files.asNondeterministic()("file_name"))
        .select("*", "_file.*")
        .drop("file_name", "_file")
    )


def ingest_html_folder(listing: DataFrame, folder: str, output: str) -> DataFrame:
    """Ingest a folder of saved pages into the page table at `output` and return that table."""
    return write_table(
        read_html_folder(listing, folder), output, **bloom_filter_options("url")
    )
