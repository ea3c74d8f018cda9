"""Detect and collapse periodic repetition in generated and scraped text.

A *run* is a maximal periodic span of words: it is at least twice as long as its smallest period and
cannot be extended in either direction. Runs of any period are found, including nested and
overlapping ones. Each document is processed within its partition, without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    call_function,
    col,
    expr,
    get,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchline.llm.corpus import limit_arrow_batch_size
from touchline.llm.suffix_automaton import find_squares

_RESULT_SCHEMA = (
    "struct<runs array<struct<start long, length long, period long>>, collapsed binary>"
)


def find_word_runs(
    words: Sequence[bytes], min_length: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run of at least `min_length` words.

    Results are sorted by start and period. All squares (tandem repeats) of a run share its start
    and period, and each extends it by one word.
    """
    ends = {
        (start, period): end
        for start, end, period in find_squares(words)
        if end - start >= min_length
    }
    return [
        (start, end - start, period) for (start, period), end in sorted(ends.items())
    ]


def _collapse_runs(
    words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]
) -> bytes:
    output_words, position = [], 0
    for repeat_start, end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        output_words += words[position:repeat_start]
        position = max(position, end)
    return b" ".join([*output_words, *words[position:]])


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add `runs` and `collapsed_text` columns computed from each row's `text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. `runs` holds the
    `start`, `length` and `period` of every run of at least `min_length` words, sorted by start and
    period. `collapsed_text` drops each run's words after its first period and joins the remaining
    words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Long texts are not truncated;
    memory use is about 200 bytes per word of prose, or twice that for a text with very few distinct
    words. Duplicate rows are preserved, and empty input gives no rows. Other columns pass through,
    but existing `runs` and `collapsed_text` columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    spark_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def process_text(text: bytes) -> tuple:
        words = text.split()
        runs = find_word_runs(words, min_length)
        return runs, _collapse_runs(words, runs)

    @arrow_udf(spark_type)
    def search_runs(texts: pa.Array) -> pa.Array:
        return pa.array(
            [process_text(text.as_py() or b"") for text in texts], arrow_type
        )

    # Mark the UDF nondeterministic so that a filter on the runs does not evaluate it twice.
    result = search_runs.asNondeterministic()(col("text").cast("binary"))
    return docs.withColumn("runs", result).withColumns(
        {
            "runs": col("runs.runs"),
            "collapsed_text": col("runs.collapsed").cast("string"),
        }
    )


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, or null if none; break ties by smallest start, then period."""
    runs = col(runs) if isinstance(runs, str) else runs
    position = array_position(runs["length"], array_max(runs["length"]))
    return get(runs, (position - 1).cast("int"))


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Summarize each row of `find_runs` as its `doc_id`, run statistics and two SHA-256 digests.

    The statistics are the run count and the start, length, period and exponent (length / period, in
    thousandths) of the `longest_run`. One digest covers a 'start,length,period' line per run, and
    the other covers the collapsed text. Other columns are dropped.
    """
    run = longest_run("runs")
    lines = expr(
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(run[name].alias(name) for name in ("start", "length", "period")),
        call_function("div", 1000 * run["length"], run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
