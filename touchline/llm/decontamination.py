"""Benchmark decontamination: find and remove training documents that overlap with test items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    expr,
    sha2,
    struct,
)

from touchline.llm.corpus import read_corpus, exclude_documents
from touchline.llm.positional_index import PositionalIndex
from touchline.scratch import new_scratch_path

WINDOW_WORDS = 10

_COVERED_WORDS = """aggregate(
    array_sort(spans),
    named_struct('words', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'words', so_far.words + greatest(0L, span.end - greatest(span.start, so_far.reach)),
        'reach', greatest(span.end, so_far.reach)
    )
).words"""


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute each indexed document's overlap with `benchmark` (`item_id`, `text`).

    A word counts as a hit if it is part of a match of `window` consecutive words of an item, or of
    the whole item if it is shorter. Returns `doc_id`, `n_words`, `n_hit`, `n_items`, `item_ids` (as
    sorted strings) and `contaminated`.

    Null and empty texts have no words, and texts of any length are searched in full. Rows with a
    null or duplicate `doc_id` are each evaluated on their own text. A duplicate `item_id` counts
    once; a null one contributes to `n_hit` but not to `n_items`. An empty benchmark flags no
    documents, and an empty corpus returns no rows. Extra columns in either table are ignored.
    """
    hits = (
        index.search(benchmark, window, slop)
        .groupBy(col("doc_id").alias("hit_id"), col("text_hash").alias("hit_hash"))
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            array_sort(collect_set(col("item_id").cast("string"))).alias("item_ids"),
        )
        .withColumn("n_hit", expr(_COVERED_WORDS))
    )
    docs = index.documents()
    return docs.join(
        hits, expr("doc_id <=> hit_id AND text_hash = hit_hash"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(array_size(item_ids), 0L) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` that `compute_contamination` would flag, preserving all columns."""
    return exclude_documents(
        docs, _build_temp_index(docs).search(benchmark, window, slop)
    )


def _build_temp_index(docs: DataFrame) -> PositionalIndex:
    return PositionalIndex.build(
        docs, new_scratch_path(docs.sparkSession, "positional-index")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    index = _build_temp_index(read_corpus(spark, data_dir, "documents"))
    return compute_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
