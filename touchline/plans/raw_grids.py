"""Cleaning, type inference and union by name for raw tables previously extracted from pages."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, transform

from touchline.errors import RowCountMismatchError
from touchline.functions.headers import flatten_header_names
from touchline.functions.parsing import decimal_number, drop_thousands_commas
from touchline.functions.text import strip_white_space
from touchline.operators.column_dictionary import ColumnDictionary, stacked_cells
from touchline.operators.column_types import (
    MAX_SCHEMA_COLUMNS,
    column_types,
    stack_typed,
)
from touchline.operators.grids import (
    clean_rows,
    explode_column_runs,
    fill_tags,
    unpivot_cells,
    evaluate_once,
    tagged_names,
    with_row_counts,
)
from touchline.operators.joins import lookup_join
from touchline.operators.numbering import compute_row_offsets
from touchline.plans.datasets import TEAM_TAGS
from touchline.scratch import materialize, new_scratch_path
from touchline.session import run_concurrently
from touchline.sources.folders import folder_writer
from touchline.sources.publication import Publication
from touchline.sources.stacked_csv import write_stacked
from touchline.sources.tables import read_repartitioned, read_table, write_table

_STORED_GRID_SCHEMA = """dataset string, grid_id bigint, n_rows bigint, team string, team_id string,
    names array<string>, rows array<array<string>>, shelf bigint"""


def _flatten_grid_headers(raw: DataFrame) -> DataFrame:
    """Flatten the headers and truncate each row to the header width."""
    rows = expr("transform(body_rows, r -> slice(r, 1, array_size(header_levels)))")
    flattened = raw.withColumn(
        "names", evaluate_once(flatten_header_names("header_levels"))
    ).withColumn("rows", rows)
    return flattened.drop("header_levels", "body_rows")


def clean_raw_grids(raw: DataFrame) -> DataFrame:
    """Flatten headers, drop empty rows and trim text. Cells beyond the header width are ignored."""
    return clean_rows(_flatten_grid_headers(raw), tidy=strip_white_space)


def _dataset_folder(dataset: str) -> str:
    return f"dataset-{quote(dataset, safe='')}"


def export_typed(
    raw: DataFrame, output: str, max_columns: int = MAX_SCHEMA_COLUMNS
) -> DataFrame:
    """Write each dataset to Parquet with one typed column per name, and return column statistics.

    A column's type is inferred from its values across all grids of the dataset. Columns after a
    dataset's first `max_columns` are stored in its `overflow` column, keyed by name.
    """
    rows = clean_raw_grids(raw).withColumn(
        "cells", transform("cells", drop_thousands_commas)
    )
    rows = materialize(rows.drop(*TEAM_TAGS), "grid-rows")
    numeric_value = decimal_number(col("cell"))
    column_dictionary = ColumnDictionary(rows, "grid_id")
    types = column_types(
        rows,
        column_dictionary,
        expr("count(cell) AS n_values"),
        expr("count_if(cell IS NULL) AS n_missing"),
        F.min(numeric_value).alias("least"),
        F.max(numeric_value).alias("greatest"),
    )
    with Publication(raw.sparkSession, output) as publication:
        for dataset in column_dictionary.datasets:
            dataset_rows, dataset_types = (
                df.where(col("dataset") == dataset) for df in (rows, types)
            )
            table = stack_typed(
                dataset_rows,
                column_dictionary,
                dataset_types,
                ["grid_id", "row_pos"],
                max_columns,
            )
            write_table(table, publication.stage(_dataset_folder(dataset)))
    return types.selectExpr(
        "dataset",
        "column_name",
        "data_type",
        "n_values",
        "n_missing",
        "if(data_type IN ('bigint', 'double'), least, NULL) AS min_value",
        "if(data_type IN ('bigint', 'double'), greatest, NULL) AS max_value",
    )


def export_stacked(raw: DataFrame, output: str) -> DataFrame:
    """Tag grids with their team, union each dataset's grids by column name and write them as CSV.

    Grids are shuffled once, to sort them for the CSV. They are also stored alongside it for
    `read_stacked`. Returns every cell of the unioned datasets by `row_index` and `col_order`, null
    where a row's source grid lacks the column. Nothing is published unless each dataset's written
    row count matches that of its grids.
    """
    spark = raw.sparkSession
    grids = with_row_counts(_flatten_grid_headers(raw)).withColumn(
        "names", tagged_names(TEAM_TAGS)
    )
    # Partition by a hash so that any dataset name, even a blank one, gives a valid folder name.
    grids = grids.withColumn("shelf", crc32("dataset"))
    with Publication(spark, output) as publication:
        staging_path = publication.stage("grids")
        folder_writer(grids).partitionBy("shelf").parquet(staging_path)
        grids = _read_grids(spark, staging_path)
        column_dictionary, offsets, dataset_counts = run_concurrently(
            spark,
            partial(ColumnDictionary, grids, "grid_id"),
            partial(_materialize_offsets, grids),
            grids.groupBy("dataset").sum("n_rows").collect,
        )
        aligned = column_dictionary.align(grids)

        def write_dataset(dataset: str, n_expected: int) -> None:
            rows = _build_stacked_rows(
                _filter_by_dataset(aligned, dataset).orderBy("grid_id")
            )
            path = publication.stage(_dataset_folder(dataset))
            if (
                n_rows := write_stacked(rows, column_dictionary, dataset, path)
            ) != n_expected:
                raise RowCountMismatchError(
                    f"wrote {n_rows} rows of {dataset}, but it has {n_expected}"
                )

        column_names, *_ = run_concurrently(
            spark,
            partial(materialize, column_dictionary.columns(), "columns"),
            *(
                partial(write_dataset, *dataset_count)
                for dataset_count in dataset_counts
            ),
        )
    grids_with_offsets = _read_grids(spark, f"{output}/grids").join(
        offsets, "grid_id", "left"
    )
    rows = _build_stacked_rows(column_dictionary.align(grids_with_offsets))
    cells = stacked_cells(rows.select("dataset", "row_index", "cells", "layout"))
    cells = explode_column_runs(cells, "col_order")
    named_cells = lookup_join(cells, column_names, ["dataset", "col_order"])
    key_exprs = ("dataset", "row_index", "int(col_order) AS col_order")
    return named_cells.selectExpr(*key_exprs, "column_name", "cell")


def _read_grids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_GRID_SCHEMA).parquet(path).where("n_rows > 0")


def _materialize_offsets(grids: DataFrame) -> DataFrame:
    """Materialize row offsets so Spark knows their size up front and can avoid shuffling grids."""
    return materialize(
        compute_row_offsets(grids, "grid_id", ["dataset"]), "row-offsets"
    )


def _filter_by_dataset(grids: DataFrame, dataset: str) -> DataFrame:
    return grids.where(
        (col("shelf") == crc32(lit(dataset))) & (col("dataset") == dataset)
    )


def _build_stacked_rows(grids: DataFrame) -> DataFrame:
    return fill_tags(clean_rows(grids, tidy=strip_white_space), TEAM_TAGS)


def read_stacked(spark: SparkSession, output: str, dataset: str) -> DataFrame:
    """Read `row_index`, `names` and `cells` of a dataset written by `export_stacked`."""
    grids = _filter_by_dataset(_read_grids(spark, f"{output}/grids"), dataset)
    grids_with_offsets = grids.join(_materialize_offsets(grids), "grid_id", "left")
    return _build_stacked_rows(grids_with_offsets).select("row_index", "names", "cells")


def clean_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables and return one row per cell."""
    rows = clean_raw_grids(read_repartitioned(spark, data_dir, "table_grids"))
    return unpivot_cells(rows.select("grid_id", "row_pos", "names", "cells"))


def grid_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column across all raw tables of a dataset, and cast the values."""
    raw = read_repartitioned(spark, data_dir, "table_grids")
    return export_typed(raw, new_scratch_path(spark, "typed-grids"))


def stack_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw tables of each dataset by column name and number the rows."""
    raw = read_table(spark, data_dir, "table_grids")
    return export_stacked(raw, new_scratch_path(spark, "stacked-grids"))
