"""Infer each column's type from all of its values, and cast to that type.

Spark schemas become impractical beyond several thousand columns. Only a dataset's leading columns
therefore become DataFrame columns; the rest become keys of a single VARIANT column, `overflow`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    map_from_entries,
    size,
    to_variant_object,
    when,
)

from touchline.functions.headers import increment_name_counter
from touchline.functions.parsing import DECIMAL_NUMBER, is_full_match
from touchline.operators.column_dictionary import ColumnDictionary, present_cells
from touchline.operators.grids import (
    disambiguate_names,
    explode_column_runs,
    evaluate_once,
)
from touchline.scratch import materialize

MAX_SCHEMA_COLUMNS = 10_000
OVERFLOW = "overflow"
# IDs such as 00123456 and 12345e12 look numeric but would be corrupted by a numeric cast.
STRING_ONLY_COLUMNS = ("team_id",)


def inferred_type() -> Column:
    """Build an aggregate that infers a type name from `cell` values grouped by `column_name`.

    The type is the first of bigint, double, boolean and string that fits every value. Null cells
    are ignored, and an all-null column defaults to string.
    """
    cell = col("cell")
    return (
        when(col("column_name").isin(*STRING_ONLY_COLUMNS), "string")
        .when(bool_and(is_full_match(cell, "[+-]?[0-9]{1,18}")), "bigint")
        .when(bool_and(is_full_match(cell, DECIMAL_NUMBER)), "double")
        .when(bool_and(is_full_match(cell, "(?i)true|false")), "boolean")
        .otherwise("string")
        .alias("data_type")
    )


def variant_object(entries: Column) -> Column:
    """Convert an array of (key, value) structs to a VARIANT object, or null if it is empty."""
    return when(size(entries) > 0, to_variant_object(map_from_entries(entries)))


def _overflow_cells(max_columns: int) -> Column:
    """Return typed (key, value) entries for an aligned row's non-null cells past `max_columns`."""
    cell = "get(cells, step.slot)"
    name = "names[step.slot]"
    first = f"greatest({max_columns} - step.col_order, 0)"
    last = "step.width - 1"
    last_name = f"if({last} > {first}, {increment_name_counter(name, f'step.skip + {last}')}, NULL)"
    key = f"concat_ws(' .. ', {increment_name_counter(name, f'step.skip + {first}')}, {last_name})"
    casts = " ".join(
        f"WHEN '{dtype}' THEN cast(try_cast({cell} AS {dtype}) AS variant)"
        for dtype in ("bigint", "double", "boolean", "string")
    )
    overflow = f"filter(layout, step -> step.col_order + step.width > {max_columns})"
    entry = f"named_struct('key', {key}, 'value', CASE step.data_type {casts} END)"
    return expr(
        f"filter(transform({overflow}, step -> {entry}), one -> one.value IS NOT NULL)"
    )


def stack_typed(
    rows: DataFrame,
    dictionary: ColumnDictionary,
    types_df: DataFrame,
    keep: Sequence[str] = (),
    max_columns: int = MAX_SCHEMA_COLUMNS,
) -> DataFrame:
    """Union a dataset's grid rows into the `keep` columns plus its first `max_columns`, typed.

    `types_df` holds the dataset's `col_order`, `width`, `column_name` and `data_type`. Typed values
    of any remaining columns go into `overflow`, keyed by name. A cell spanning a compressed run of
    overflow columns is stored once, under the key '<first name> .. <last name>'.
    """
    capped_width = expr(f"least(width, {max_columns + 1} - col_order)")
    leading_runs = types_df.where(f"col_order <= {max_columns}").withColumn(
        "width", capped_width
    )
    schema_df = explode_column_runs(leading_runs, "col_order").select(
        "col_order", "column_name", "data_type"
    )
    schema, overflow_cols = sorted(schema_df.collect()), []
    if len(schema) > max_columns:
        schema, overflow_cols = schema[:max_columns], [variant_object(col("_entries"))]
        aligned = dictionary.align(
            rows, types_df.select("dataset", "col_order", "data_type")
        )
        aligned = aligned.withColumn("_entries", _overflow_cells(max_columns))
    else:
        aligned = dictionary.align(rows)
    n_repeats = f"int(greatest(least(step.width, {max_columns} - step.col_order), 0))"
    ordered_cells = f"flatten(transform(layout, step -> array_repeat(get(cells, step.slot), {n_repeats})))"
    casts = [f"try_cast(_cells[{i}] AS {dtype}) AS _{i}" for i, _, dtype in schema]
    reserved_names = [*keep, *[OVERFLOW] * len(overflow_cols)]
    return (
        aligned.select(*keep, *overflow_cols, expr(ordered_cells))
        .toDF(*reserved_names, "_cells")
        .selectExpr(*reserved_names, *casts)
        .toDF(
            *reserved_names,
            *disambiguate_names([name for _, name, _ in schema], reserved_names),
        )
    )


def flag_repeated_headers(rows: DataFrame) -> DataFrame:
    """Set `repeated_header` on grid rows where most non-null cells match their column's header."""
    levels = "concat('_', regexp_replace(name, '[.][0-9]+$', ''), '_')"
    is_match = f"cell RLIKE '[^0-9]' AND contains({levels}, concat('_', cell, '_'))"
    matches = (
        f"filter(zip_with(names, cells, (name, cell) -> {is_match}), echo -> echo)"
    )
    is_header = expr(f"2 * size({matches}) > size(array_compact(cells))")
    return rows.withColumn("repeated_header", is_header)


def extract_banners(rows: DataFrame) -> DataFrame:
    """Move text spanning three or more cells, such as 'Postponed', to a `banner` column."""
    spans_three = "cell = get(cells, at + 1) AND cell = get(cells, at + 2) AND cell RLIKE r'\\p{L}'"
    banner = expr(f"get(filter(cells, (cell, at) -> {spans_three}), 0)")
    masked = expr("transform(cells, cell -> if(cell = banner, NULL, cell))")
    return rows.withColumn("banner", evaluate_once(banner)).withColumn(
        "cells", evaluate_once(masked)
    )


def column_types(
    rows: DataFrame, dictionary: ColumnDictionary, *extra_aggs: Column
) -> DataFrame:
    """Materialize the column types for `stack_typed`, plus any per-column aggregates of `cell`."""
    by_column = present_cells(dictionary.align(rows)).groupBy(
        "dataset", "col_order", "width", "column_name"
    )
    return materialize(by_column.agg(inferred_type(), *extra_aggs), "column-types")


def infer_types(
    rows: DataFrame,
    order_col: str,
    keep: Sequence[str] = (),
    max_columns: int = MAX_SCHEMA_COLUMNS,
) -> DataFrame:
    """Union grid rows into typed columns, ordered by first appearance in `order_col`.

    Column names are preserved, so names like `Gls.1` need backticks. Rows flagged `repeated_header`
    are kept but excluded from inference; their text becomes null in numeric columns. This eagerly
    scans the names and then the cells, and scans both again when the result is evaluated.
    """
    dictionary = ColumnDictionary(rows, order_col)
    inference_rows = rows.withColumn("cells", expr("if(repeated_header, NULL, cells)"))
    types_df = column_types(inference_rows, dictionary)
    return stack_typed(
        rows, dictionary, types_df, [*keep, "repeated_header"], max_columns
    )
