"""Find record boundaries in CSV files that are too large for a single task.

Quoted fields can contain newlines, so a task that starts mid-file cannot know whether it is inside
one. Each chunk is therefore parsed speculatively for both initial quote states. One summary row
per chunk is then used to resolve its actual initial state and its record offset.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from touchline.functions.csv_text import leaves_quote_open
from touchline.operators.joins import lookup_join
from touchline.operators.numbering import add_row_numbers
from touchline.scratch import materialize

_CHUNK_KEY = ["file_path", "piece"]
# Several chained windows each buffer a whole chunk; a full input split would exhaust the heap.
_LINES_PER_CHUNK = 4000
# Quote state after a row (1 = open, 0 = closed), given a closed or an open initial state.
_QUOTE_STATE_COLUMNS = ("if_closed", "if_open")


def read_raw_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Split a file, directory or glob into raw records, in parallel across Spark's input splits.

    Returns the files (`file_id`, numbered by path, and `n_records`) and their records (`file_id`,
    zero-based `number`, `record`). Byte-order marks, empty lines and each file's trailing newline
    are dropped. An unterminated quote turns the rest of its file into a single record.
    """
    lines = materialize(_lines(spark, path), "csv-lines")
    chunks = materialize(_summarize_chunks(lines), "csv-pieces")
    record_counts = chunks.groupBy("file_path").agg(
        F.sum("n_records").alias("n_records")
    )
    files = add_row_numbers(record_counts, ["file_path"], "file_id")
    chunk_starts = materialize(
        chunks.join(files.drop("n_records"), "file_path"), "csv-starts"
    )
    resolved_lines = lookup_join(lines, chunk_starts, _CHUNK_KEY, "inner").withColumn(
        "own", expr("cases[starts_open]")
    )
    record_lines = resolved_lines.where("own.begins OR own.continues").selectExpr(
        "file_id",
        "records_before + own.n_begun - 1 AS number",
        "piece",
        "line",
        "own.continues OR own.open = 1 AS partial",
        r"if(own.open = 0 AND endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
    )
    sorted_lines = sort_array(collect_list(struct("piece", "line", "text")))["text"]
    multiline_records = (
        record_lines.where("partial")
        .groupBy("file_id", "number")
        .agg(array_join(sorted_lines, "\n"))
    )
    single_line_records = record_lines.where("NOT partial").selectExpr(
        "file_id", "number", "text AS record"
    )
    return files.select("file_id", "n_records"), single_line_records.union(
        multiline_records
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, with `cases` holding their parse state for each initial chunk quote state."""
    text = col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        leaves_quote_open(text).cast("int").alias("if_closed"),
        leaves_quote_open(concat(lit('"'), text)).cast("int").alias("if_open"),
    )
    lines = lines.withColumn(
        "piece", expr(f"(file_block_start, line DIV {_LINES_PER_CHUNK})")
    )
    chunk_window = Window.partitionBy(_CHUNK_KEY).orderBy("line")

    def build_parse_state(state_column: str, initial_state: int) -> Column:
        continues_record = lag(state_column, 1, initial_state).over(chunk_window) == 1
        begins_record = ~continues_record & ~col("text").isin("", "\r")
        return struct(
            col(state_column).alias("open"),
            continues_record.alias("continues"),
            begins_record.alias("begins"),
            count_if(begins_record).over(chunk_window).alias("n_begun"),
        )

    parse_states = array(
        *(
            build_parse_state(name, initial_state)
            for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
        )
    )
    return _propagate_quote_state(lines, chunk_window).select(
        *_CHUNK_KEY, "line", "text", parse_states.alias("cases")
    )


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's initial quote state, number of records starting in it, and record offset."""
    chunk_ends = lines.groupBy(_CHUNK_KEY).agg(max_by("cases", "line").alias("cases"))
    end_states = {
        name: col("cases")[initial_state]["open"]
        for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    file_window = Window.partitionBy("file_path").orderBy("piece")
    return (
        _propagate_quote_state(chunk_ends.withColumns(end_states), file_window)
        .withColumn("starts_open", lag("if_closed", 1, 0).over(file_window))
        .selectExpr(
            *_CHUNK_KEY, "starts_open", "cases[starts_open].n_begun AS n_records"
        )
        .withColumn(
            "records_before", F.sum("n_records").over(file_window) - col("n_records")
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative states over `window`.

    A row preserves the state, toggles it, or resets it (same result for either input state). The
    cumulative state is therefore the parity of `if_closed` from the last reset onward, or from the
    start of the window if there has been no reset.
    """
    running_sum = F.sum("if_closed").over(window)
    is_reset = col("if_closed") == col("if_open")
    sum_before_reset = last(
        when(is_reset, running_sum - col("if_closed")), ignorenulls=True
    ).over(window)
    parities = [
        (running_sum + coalesce(sum_before_reset, lit(initial_state))) % 2
        for initial_state in (0, 1)
    ]
    return df.withColumns(
        {
            name: parity.cast("int")
            for name, parity in zip(_QUOTE_STATE_COLUMNS, parities)
        }
    )
