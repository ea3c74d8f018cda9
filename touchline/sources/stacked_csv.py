"""Stacked CSV output: tables with different columns, unioned by column name.

Records are built from arrays, so a header of any width needs no Spark schema, and each column from
another table adds only one comma per row.
"""

import logging
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, expr, get, transform, when

from touchline.functions.csv_text import csv_field, needs_quotes
from touchline.operators.column_dictionary import ColumnDictionary
from touchline.sources import csv_parts
from touchline.sources.folders import to_arrow_uri, make_folder, make_marker
from touchline.sources.publication import Publication

log = logging.getLogger(__name__)

# Serialize the writer with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_parts)

_WIDE_SUFFIX = "_wide"
# Up to this many columns, a record is one string and a table is stacked regardless of padding size.
_WIDE_TABLE_THRESHOLD = 10_000
_MAX_PADDING_BYTES = 2**30


def output_name(n_rows: Column) -> Column:
    """Return the output name for a page's grid: its `dataset` (of `n_rows`) or `<dataset>_wide`.

    Every CSV row needs a comma for each column of every stacked table. A table with over 10,000
    columns that would add more than 1 GiB of this padding is written in full to a separate output.
    """
    n_cols = expr("coalesce(element_at(edges, -1), size(names))")
    is_too_wide = (n_cols > _WIDE_TABLE_THRESHOLD) & (
        n_cols * n_rows.cast("double") > _MAX_PADDING_BYTES
    )
    return concat("dataset", when(is_too_wide, _WIDE_SUFFIX).otherwise(""))


def _encode_record_segments(rows: DataFrame) -> DataFrame:
    """Encode each record as one string or, if it is very wide, as run-length encoded segments.

    Most records need no quoting or run expansion, so both are checked per record, not per cell.
    """
    quoted_fields = transform("layout.slot", lambda slot: csv_field(get("cells", slot)))
    unquoted_fields = expr(
        "transform(layout.slot, slot -> coalesce(get(cells, slot), ''))"
    )
    fields = when(needs_quotes(array_join("cells", "")), quoted_fields).otherwise(
        unquoted_fields
    )
    run_sql = "if(step.width = 1, field, array_join(array_repeat(field, int(step.width)), ','))"
    runs_sql = f"if(n_cols = size(layout), fields, zip_with(fields, layout, (field, step) -> {run_sql}))"
    record_sql = rf"array_join({runs_sql}, ',') || '\n'"
    is_last_sql = "step.col_order + step.width = n_cols"
    run_segments_sql = rf"""flatten(zip_with(fields, layout, (field, step) -> array(
        named_struct('text', field || ',', 'times', step.width - 1, 'ends_record', false),
        named_struct(
            'text', field || if({is_last_sql}, '\n', ','), 'times', 1L, 'ends_record', {is_last_sql})
    )))"""
    single_segment_sql = (
        f"array(named_struct('text', {record_sql}, 'times', 1L, 'ends_record', true))"
    )
    n_cols = expr(
        "element_at(layout, -1).col_order + element_at(layout, -1).width AS n_cols"
    )
    return rows.select("layout", n_cols, fields.alias("fields")).selectExpr(
        f"inline(if(n_cols <= {_WIDE_TABLE_THRESHOLD}, {single_segment_sql}, {run_segments_sql}))"
    )


def write_stacked(
    rows: DataFrame, columns: ColumnDictionary, dataset: str, path: str
) -> int:
    """Write one dataset's aligned grid rows to the new folder `path`, preserving their order.

    Files use the `write_csv` format and each includes the header. Empty input produces one
    header-only file. Returns the number of records written to completed files.
    """
    spark = rows.sparkSession
    make_folder(spark, path)
    uris = {
        "folder": to_arrow_uri(spark, path),
        "dictionary": to_arrow_uri(spark, columns.path),
    }
    write_part = partial(csv_parts.write_part, dataset=dataset, **uris)

    def write_segments(segments: DataFrame) -> list[int]:
        file_stats = segments.mapInArrow(write_part, "n_records long")
        return [row.n_records for row in file_stats.collect()]

    empty_segment = ("'' AS text", "1L AS times", "false AS ends_record")
    counts = write_segments(_encode_record_segments(rows)) or write_segments(
        spark.range(1, numPartitions=1).selectExpr(*empty_segment)
    )
    make_marker(spark, f"{path}/_SUCCESS")
    return sum(counts)


def write_with_wide(
    rows: DataFrame, columns: ColumnDictionary, dataset: str, publication: Publication
) -> int:
    """Stage the rows `output_name` routed to `dataset` or `<dataset>_wide` and return the count."""
    output_names = [dataset]
    wide_name = dataset + _WIDE_SUFFIX
    if wide_name in columns.datasets:
        log.warning(
            "Some tables are too wide to stack with the others; they go to %s",
            wide_name,
        )
        output_names.append(wide_name)
    else:
        publication.withdraw(wide_name)
    return sum(
        write_stacked(
            rows.where(col("dataset") == name), columns, name, publication.stage(name)
        )
        for name in output_names
    )
