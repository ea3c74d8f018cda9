"""Fuzzy join that finds every pair within edit distance 2, using blocking to avoid a cross join."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from touchline.operators.partitions import spread

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 4


def find_fuzzy_matches(
    query_df: DataFrame, known_df: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Match each query `name` to every `known_name` within two edits and with equal `scope_cols`.

    Adds the edit `distance`. The result can contain duplicate pairs, so callers must aggregate it.

    Each known name is split into four segments. Two edits affect at most two segments, so the
    other two also occur, slightly shifted, in any near match. Those remaining segments form the
    blocking key, and candidates are then filtered by the edit distance of the full names. All
    names in a scope with the same length and half their letters in common are compared, so this
    suits a narrow scope such as a squad. Use `find_word_matches` for names with common suffixes.
    """
    probe_df = _with_blocking_keys(spread(query_df, "name"), "name", MAX_EDIT_DISTANCE)
    index_df = _with_blocking_keys(spread(known_df, "known_name"), "known_name", 0)
    # Size estimates ignore the explode, so without the hint Spark might broadcast a large side.
    return (
        probe_df.join(index_df.hint("merge"), ["_remainder", *scope_cols])
        .withColumn("distance", levenshtein("name", "known_name", MAX_EDIT_DISTANCE))
        .where("distance >= 0")
        .drop("_remainder")
    )


def _with_blocking_keys(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Hash `text_col` without segments i and j, assuming edits changed their lengths by a and b."""
    length_deltas = range(-max_edits, max_edits + 1)
    variants = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'a', {a}, 'b', {b})"
        for (i, j), a, b in product(
            combinations(range(_NUM_SEGMENTS), 2), length_deltas, length_deltas
        )
        if abs(a) + abs(b) <= max_edits and (j > i + 1 or b == 0)
    )
    i_start, i_end, j_start, j_end = (
        f"int((_cut.{segment}) * _length DIV {_NUM_SEGMENTS})"
        for segment in ("i", "i + 1", "j", "j + 1")
    )
    blocking_key = f"""xxhash64(_length, _cut.i, _cut.j,
        left({text_col}, {i_start}),
        substr({text_col}, {i_end} + _cut.a + 1, {j_start} - {i_end}),
        substr({text_col}, {j_end} + _cut.a + _cut.b + 1))"""
    return (
        df.selectExpr("*", f"explode(array({variants})) AS _cut")
        .selectExpr("*", f"bigint(length({text_col})) - _cut.a - _cut.b AS _length")
        .selectExpr("*", f"{blocking_key} AS _remainder")
        .drop("_cut", "_length")
    )
