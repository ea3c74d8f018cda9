"""Clean, tag and union tables whose schemas are only known at runtime.

A *grid* is a single row holding an entire table as `names` and `rows`. A *grid row* holds one row
of that table as `names` and `cells`. Storing column names as data lets any number of layouts share
one DataFrame, so unions need no schema alignment. CSV is written directly from this form; DataFrame
columns are only created for an explicit list of fields or for a typed table.

Grids parsed from pages also have `edges`, which is null unless wide spans were compressed so that
one name and its cells represent a run of columns; see `touchline.functions.layout`.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    concat,
    exists,
    explode,
    get,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.functions.headers import extract_name_counter, split_name_on_counter
from touchline.functions.layout import slot_width
from touchline.functions.parsing import drop_thousands_commas
from touchline.functions.text import has_value, string_array_literal

PAGE_GRID_COLUMNS = ("names", "edges", "rows")
_COLUMNS_PER_CHUNK = 65_536


class Field(NamedTuple):
    """An output column definition: its name, source header and conversion function."""

    name: str
    header: str
    convert: Callable[[Column], Column] = lambda text: text


def evaluate_once(expr: Column) -> Column:
    """Force an expensive column expression to be evaluated exactly once per row.

    Catalyst inlines a plain projection into every downstream filter on it, and even into lambdas,
    where it is evaluated per element. Generator output is never inlined, so the expression is
    wrapped in a single-element array and exploded.
    """
    return explode(array(expr))


def _posexplode(
    df: DataFrame, array_col: str, pos_col: str, value_col: str
) -> DataFrame:
    """Like `posexplode`, but avoid the inferred filter that evaluates the array two more times."""
    exploded = df.select("*", posexplode_outer(array_col).alias(pos_col, value_col))
    return exploded.where(f"{pos_col} IS NOT NULL").drop(array_col)


@cache
def _non_empty_rows() -> Column:
    """Return a grid's non-empty rows as an array of (`row_pos`, `cells`) structs."""
    indexed_rows = (
        "transform(rows, (cells, at) -> named_struct('row_pos', at, 'cells', cells))"
    )
    return F.filter(F.expr(indexed_rows), lambda row: exists(row["cells"], has_value))


def with_row_counts(grids: DataFrame) -> DataFrame:
    """Add `n_rows`, the number of rows `clean_rows` would keep, without exploding the grid."""
    return grids.withColumn("n_rows", array_size(_non_empty_rows()).cast("bigint"))


def grid_rows(grids: DataFrame) -> DataFrame:
    """Explode grids into grid rows with a zero-based `row_pos`."""
    return _posexplode(grids, "rows", "row_pos", "cells")


def clean_cell(
    cell: Column, tidy: Callable[[Column], Column] = drop_thousands_commas
) -> Column:
    """Return null for a missing value; otherwise apply `tidy` to the cell."""
    return when(has_value(cell), tidy(cell))


def clean_rows(
    grids: DataFrame, tidy: Callable[[Column], Column] = drop_thousands_commas
) -> DataFrame:
    """Explode grids, drop empty rows and clean the remaining cells.

    Dropped rows leave gaps in `row_pos`. Footers and repeated headers are kept. If the input has a
    `first_row` column, the remaining rows get a consecutive `row_index` starting at that offset.
    """
    filtered = grids.withColumn("rows", _non_empty_rows())
    rows = _posexplode(filtered, "rows", "_kept", "_row").select("*", "_row.*")
    if "first_row" in grids.columns:
        rows = rows.withColumn("row_index", F.expr("first_row + _kept"))
    cells = transform("cells", lambda cell: clean_cell(cell, tidy))
    return rows.withColumn("cells", evaluate_once(cells)).drop(
        "first_row", "_kept", "_row"
    )


def row_section() -> Column:
    """Return a `section` column that labels each HTML table row as 'body' or 'foot'."""
    return F.expr("if(row_pos < n_body_rows, 'body', 'foot') AS section")


def explode_column_runs(runs: DataFrame, pos_col: str) -> DataFrame:
    """Explode each run, in chunks, into one row for each of its `width` columns.

    `pos_col` and the counter in `column_name`, if present, increment from the run's first column.
    Nearly all runs have width 1; these use a null step to avoid building a sequence.
    """
    updates = {pos_col: F.expr(f"{pos_col} + coalesce(_step, 0)")}
    if "column_name" in runs.columns:
        parts = split_name_on_counter("column_name")
        counter = extract_name_counter("column_name")
        stem = f"struct({parts} AS parts, {counter} AS first)"
        runs = runs.withColumn("_stem", F.expr(f"if(width > 1, {stem}, NULL)"))
        incremented_name = "array_join(_stem.parts, string(_stem.first + _step))"
        updates["column_name"] = F.expr(
            f"if(_step > 0, {incremented_name}, column_name)"
        )
    chunk_starts = f"if(width > 1, sequence(0, width - 1, {_COLUMNS_PER_CHUNK}), NULL)"
    chunk_end = f"least(_share + {_COLUMNS_PER_CHUNK}, width) - 1"
    return (
        runs.where("width > 0")
        .selectExpr("*", f"explode_outer({chunk_starts}) AS _share")
        .selectExpr("*", f"explode_outer(sequence(_share, {chunk_end})) AS _step")
        .withColumns(updates)
        .drop("width", "_stem", "_share", "_step")
    )


def _expand_slots(slots: DataFrame) -> DataFrame:
    """Expand one row per slot, indexed by `col_pos`, into one row per column."""
    if "edges" not in slots.columns:
        return slots
    first_column = F.expr("coalesce(get(edges, col_pos), col_pos)")
    runs = slots.withColumns(
        {"width": F.expr(slot_width("col_pos")), "col_pos": first_column}
    )
    return explode_column_runs(runs.drop("edges"), "col_pos")


def explode_by_column(grids: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Explode the per-slot `array_col` into one row per column, with `col_pos` and `value_col`."""
    return _expand_slots(_posexplode(grids, array_col, "col_pos", value_col))


def unpivot_cells(rows: DataFrame) -> DataFrame:
    """Unpivot each grid row into one row per column, with `col_pos`, `column_name` and `cell`."""
    cells = _posexplode(rows, "names", "col_pos", "column_name")
    return _expand_slots(
        cells.withColumn("cell", get("cells", "col_pos")).drop("cells")
    )


def project_grids(grids: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode grids into cleaned rows with the given `fields`, resolving headers once per grid.

    A missing header yields null. For duplicate headers, the leftmost column is used.
    """
    headers = string_array_literal([field.header for field in fields])
    slots = transform(
        headers, lambda name: (array_position("names", name) - 1).cast("int")
    )
    rows = clean_rows(
        grids.withColumn("_slots", evaluate_once(slots)).drop("names", "edges")
    )
    field_exprs = {
        field.name: field.convert(F.expr(f"get(cells, _slots[{i}])"))
        for i, field in enumerate(fields)
    }
    return rows.withColumns(field_exprs).drop("cells", "_slots")


def _cells_by_header(headers: Column) -> Column:
    """Align a grid row's cells to `headers`, using the leftmost match or null if there is none."""
    return transform(
        headers,
        lambda name: get("cells", (array_position("names", name) - 1).cast("int")),
    )


def with_fields(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one column per field to grid rows. A missing header yields null."""
    selected = col("_picked")
    headers = string_array_literal([field.header for field in fields])
    return (
        rows.withColumn("_picked", evaluate_once(_cells_by_header(headers)))
        .withColumns(
            {field.name: field.convert(selected[i]) for i, field in enumerate(fields)}
        )
        .drop("_picked")
    )


def pick_columns(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace the `names` and `cells` of grid rows with one column per field."""
    return with_fields(rows, fields).drop("names", "cells")


def tagged_names(tag_cols: Sequence[str]) -> Column:
    """Return `names` with any missing `tag_cols` appended."""
    return concat("names", array_except(string_array_literal(tag_cols), "names"))


def fill_tags(rows: DataFrame, tag_cols: Sequence[str]) -> DataFrame:
    """Copy the values of `tag_cols` into the cells whose names match exactly."""

    def fill_cell(name: Column, value: Column) -> Column:
        for tag in tag_cols:
            value = when(name == tag, col(tag).cast("string")).otherwise(value)
        return value

    return rows.withColumn(
        "cells", evaluate_once(zip_with("names", "cells", fill_cell))
    )


def tag_rows(rows: DataFrame, tag_cols: Sequence[str]) -> DataFrame:
    """Add `tag_cols` as cells of each grid row, overwriting cells whose names match exactly."""
    return fill_tags(
        rows.withColumn("names", evaluate_once(tagged_names(tag_cols))), tag_cols
    )


def first_seen_names(grids: DataFrame, order_col: str, *keys: str) -> DataFrame:
    """Return each distinct `column_name` per `keys`, with a `first_seen` sort key."""
    headers = grids.groupBy(*keys, "names").agg(F.min(order_col).alias(order_col))
    return (
        headers.select(
            *keys, order_col, posexplode("names").alias("col_pos", "column_name")
        )
        .groupBy(*keys, "column_name")
        .agg(F.min(struct(order_col, "col_pos")).alias("first_seen"))
    )


def to_wide(
    rows: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert grid rows to wide format: the `keep` columns, then one string column per name."""
    aligned = _cells_by_header(string_array_literal(names))
    cells = [f"_aligned[{i}]" for i in range(len(names))]
    return (
        rows.withColumn("_aligned", aligned)
        .selectExpr(*keep, *cells)
        .toDF(*keep, *names)
    )


def disambiguate_names(names: Sequence[str], in_use: Sequence[str] = ()) -> list[str]:
    """Suffix names that collide under Spark's case-insensitive resolution, such as Team and team.

    The lower-case spelling keeps its name unless it is already `in_use`.
    """
    reserved = {name.lower() for name in names}
    used = {name.lower() for name in in_use}
    renamed = list(names)
    for position in sorted(
        range(len(names)), key=lambda i: names[i] != names[i].lower()
    ):
        name, suffix = names[position], 0
        while name.lower() in (reserved | used if suffix else used):
            suffix += 1
            name = f"{names[position]}.{suffix}"
        used.add(name.lower())
        renamed[position] = name
    return renamed
