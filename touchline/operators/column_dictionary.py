"""Union grids by column name, with no limit on the number of columns.

Each dataset's column names are ranked by first appearance in a stored table. Each distinct header
is joined to that table once, and grids only look up their header's precomputed layout. Column names
are never collected to the driver, and a compressed run of millions of columns stays a single row.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lead, sort_array, struct

from touchline.functions.headers import (
    increment_name_counter,
    extract_name_counter,
    split_name_on_counter,
)
from touchline.functions.layout import slot_width
from touchline.operators.joins import lookup_join
from touchline.operators.numbering import partition_by_range, add_exclusive_prefix_sum
from touchline.scratch import materialize, materialize_with_metrics, new_scratch_path

_HEADER_ID = "unhex(sha2(to_json(struct(dataset, names, edges)), 256)) AS header_id"
_NAME_KEYS = ["dataset", "parts", "number"]
# Up to this many runs across distinct headers are processed in one partition to avoid shuffles.
_MAX_SINGLE_TASK_RUNS = 20_000


def _with_defaults(grids: DataFrame) -> DataFrame:
    """Default a missing `dataset` column to '' and missing `edges` to null (uncompressed)."""
    defaults = {
        "dataset": "'' AS dataset",
        "edges": "cast(NULL AS array<int>) AS edges",
    }
    missing = [expr for name, expr in defaults.items() if name not in grids.columns]
    return grids.selectExpr("*", *missing) if missing else grids


def _split_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Split runs that share a dataset and name pattern so that any two are equal or disjoint."""
    keys = ["dataset", "parts"]
    wide_runs = runs.where("width > 1")
    bounds = runs.selectExpr(
        *keys, "explode(array(number, number + width)) AS cut"
    ).distinct()
    splits = lookup_join(bounds, wide_runs, keys, "inner").where(
        "cut - number BETWEEN 0 AND width"
    )
    next_split = lead("cut").over(
        Window.partitionBy("header_id", "slot").orderBy("cut")
    )
    segments = splits.withColumns(
        {
            "skip": F.expr("cut - number"),
            "number": col("cut"),
            "width": (next_split - col("cut")).cast("int"),
        }
    )
    return runs.where("width = 1").unionByName(
        segments.where("width IS NOT NULL").drop("cut")
    )


class ColumnDictionary:
    """Index of the columns in each dataset's grids, ranked by first appearance in `order_col`.

    Grids or grid rows with the same `order_col` value must have the same header. The directory
    `path` stores each `dataset`'s columns in that order as runs of `width` names. A run's names are
    built by joining `parts` with consecutive counters starting at `number`.
    """

    def __init__(self, grids: DataFrame, order_col: str):
        spark = grids.sparkSession
        by_header = _with_defaults(grids).groupBy("dataset", "names", "edges")
        headers = by_header.agg(F.min(order_col).alias("first_grid")).selectExpr(
            "*", _HEADER_ID
        )
        runs = headers.selectExpr("*", "posexplode(names) AS (slot, name)").selectExpr(
            "dataset",
            "header_id",
            "first_grid",
            "slot",
            f"{split_name_on_counter('name')} AS parts",
            f"{extract_name_counter('name')} AS number",
            f"{slot_width('slot')} AS width",
            "0L AS skip",
        )
        metrics = "count(*)", "count_if(width > 1)", "collect_set(dataset)"
        runs, n_runs, n_compressed, datasets = materialize_with_metrics(
            runs, "header-runs", *metrics
        )
        if n_compressed:
            runs, n_runs = materialize_with_metrics(
                _split_overlapping_runs(runs), "header-runs", "count(*)"
            )
        is_small = n_runs <= _MAX_SINGLE_TASK_RUNS

        def coalesce_if_small(df: DataFrame) -> DataFrame:
            return df.coalesce(1).hint("shuffle_hash") if is_small else df

        self.datasets = sorted(datasets)
        self.path = new_scratch_path(spark, "column-names")
        self._runs = coalesce_if_small(runs)
        first_seen = F.expr("min(struct(first_grid, slot, skip)) AS first_seen")
        distinct_runs = self._runs.groupBy(*_NAME_KEYS, "width").agg(first_seen)
        ranges = partition_by_range(
            distinct_runs, "dataset", "first_seen", is_short=is_small
        )
        ranges.write.parquet(self.path)
        ranges = coalesce_if_small(spark.read.schema(ranges.schema).parquet(self.path))
        self._ranked = add_exclusive_prefix_sum(
            ranges, "width", "col_order", "first_seen", ["dataset"]
        )
        self._totals = ranges.groupBy("dataset").agg(F.sum("width").alias("n_cols"))

    def columns(self) -> DataFrame:
        """Return each run's `dataset`, `width`, and starting `col_order` and `column_name`."""
        first_name = "array_join(parts, string(number)) AS column_name"
        return self._ranked.selectExpr("dataset", "col_order", "width", first_name)

    def align(self, grids: DataFrame, metadata: DataFrame | None = None) -> DataFrame:
        """Add a `layout` to the grids this dictionary was built from, ideally before exploding.

        The layout covers all of the dataset's columns in segments of `width` columns starting at
        `col_order`. Each segment maps to a `slot` in the grid, offset by `skip` columns, or to null
        if the grid lacks those columns. Optional `metadata`, keyed by `dataset` and `col_order`,
        supplies additional segment fields.
        """
        layouts = self._plain_layouts if metadata is None else self._layouts(metadata)
        keyed = _with_defaults(grids).selectExpr("*", _HEADER_ID)
        return lookup_join(keyed, layouts, ["header_id"]).drop("header_id")

    @cached_property
    def _plain_layouts(self) -> DataFrame:
        return self._layouts(None)

    def _layouts(self, metadata: DataFrame | None) -> DataFrame:
        ranked, fields = self._ranked.select(*_NAME_KEYS, "col_order"), ["slot", "skip"]
        if metadata is not None:
            ranked = ranked.join(metadata, ["dataset", "col_order"], "left")
            fields += metadata.drop("dataset", "col_order").columns
        segments = sort_array(
            collect_list(struct("col_order", "width", *fields))
        ).alias("own")
        headers = (
            lookup_join(self._runs, ranked, _NAME_KEYS)
            .groupBy("dataset", "header_id")
            .agg(segments)
        )
        null_fields = "".join(f", '{field}', NULL" for field in fields)
        gaps = f"""zip_with(
            concat(array(0L), transform(own, step -> step.col_order + step.width)),
            concat(own.col_order, array(n_cols)),
            (start, stop) -> named_struct('col_order', start, 'width', stop - start{null_fields}))"""
        layout = (
            f"sort_array(concat(own, filter({gaps}, gap -> gap.width > 0))) AS layout"
        )
        layouts = lookup_join(headers, self._totals, ["dataset"]).selectExpr(
            "header_id", layout
        )
        return materialize(layouts, "layouts")


def stacked_cells(rows: DataFrame) -> DataFrame:
    """Explode aligned grid rows into one row per layout segment, with its fields and `cell`."""
    segments = rows.selectExpr("*", "inline_outer(layout)")
    return segments.selectExpr("*", "get(cells, slot) AS cell").drop(
        "layout", "cells", "edges"
    )


def present_cells(rows: DataFrame) -> DataFrame:
    """Return the `stacked_cells` present in the source grid, each with its first `column_name`."""
    present = stacked_cells(rows).where("slot IS NOT NULL")
    named = present.selectExpr(
        "*", f"{increment_name_counter('names[slot]', 'skip')} AS column_name"
    )
    return named.drop("names", "slot", "skip")
