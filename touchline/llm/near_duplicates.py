"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

1. Sketch every text in one pass. Identical shingle sets are deduplicated into a single node.
2. Compare each bucket member only with the bucket's centre, using the full shingle sets, so a
   bucket of n nodes costs n - 1 comparisons. Verified edges are merged into connected components.
3. A star graph misses edges between two members that are both dissimilar to its centre. Members of
   buckets that still span several components therefore go through an exact prefix filter, which
   looks only for edges between different components.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from touchline.errors import InputError
from touchline.llm.arrays import to_list_array, offsets, split_text_batches
from touchline.llm.corpus import (
    prepare_keyed_texts,
    materialize_keys,
    read_corpus,
    document_join_condition,
    exclude_documents,
)
from touchline.llm.prefix_filter import find_candidate_pairs
from touchline.llm.shingles import OnePermutationHash, shingle_sets
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize

_TEXT_BATCH_BYTES = 2 * 2**20
_PREFERRED_BANDS = 40
_FIRST_QUOTA = 16


def choose_lsh_params(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Choose bands and rows to miss a pair at `threshold` with probability at most `miss_rate`."""
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise InputError(
            "the similarity threshold and the miss rate must lie between 0 and 1"
        )
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(miss_rate) / math.log1p(-min(threshold**rows, 0.99)))
        if bands <= _PREFERRED_BANDS:
            break
    return bands, rows


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) connected by a Jaccard similarity of at least `threshold`.

    Each document is represented by its set of `width`-word shingles, split on ASCII whitespace with
    A-Z lowercased; a shorter document is a single shingle. Every edge is verified on the full sets
    of 64-bit shingle hashes. Returns `doc_id`, `text_hash`, `n_shingles`, `component_id` (the
    group's minimum id) and `kept` (whether the row has that id) for each row.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Rows with
    a duplicate id are each grouped by their own text. `component_id` is null only if the group has
    no non-null id. Empty input gives no rows, and extra columns are ignored.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    hasher = OnePermutationHash(*choose_lsh_params(threshold, miss_rate))
    sketches = prepare_keyed_texts(docs).mapInArrow(
        partial(_compute_sketches, hasher, width),
        "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    first_copy = F.min(struct("node", "doc_id", "text_hash", "buckets")).alias("copy")
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_copy)
        .select("copy.*")
    )

    star_edges = _build_star_edges(nodes)
    edges = materialize(star_edges.select("node", "other").distinct(), "star-edges")
    candidate_nodes = edges.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    sets = _compute_shingle_sets(
        docs, sketches.join(candidate_nodes, "node", "left_semi"), width
    )
    roots = connected_components(_confirmed(edges, sets, similarity))

    unresolved_nodes = materialize(
        _find_unresolved_nodes(star_edges, roots), "unsettled"
    )
    if not unresolved_nodes.isEmpty():
        pairs = find_candidate_pairs(sets.join(unresolved_nodes, "node"), similarity)
        roots = _merge_components(roots, pairs, sets, similarity)
    return _assign_group_ids(sketches, roots)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate `docs` to one row per group of `near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept. Rows with the same id and text are also reduced to one.
    """
    groups = near_duplicate_groups(docs, threshold, width)
    copy_counts = groups.groupBy("doc_id", "text_hash", "kept").count()
    duplicates = materialize(copy_counts.where("NOT kept OR count > 1"), "surplus")
    repeated_keys = materialize_keys(
        duplicates.where("kept").select("doc_id", "text_hash"), "repeated"
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", "text")
    deduplicated = (
        rows.join(
            repeated_keys, document_join_condition(rows, repeated_keys), "left_semi"
        )
        .groupBy("doc_id", xxhash64("text"))
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return exclude_documents(docs, duplicates).union(deduplicated.select("row.*"))


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        offsets(list(map(len, arrays))), np.concatenate(arrays).view(np.int64)
    )


def _compute_sketches(
    hasher: OnePermutationHash, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_text_batches(batches, _TEXT_BATCH_BYTES):
        sets = shingle_sets(docs["text"].to_pylist(), width)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxh3_128_digest, sets)),
                "buckets": _to_list_array(list(map(hasher.buckets, sets))),
            }
        )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each `node` in a shared `bucket` to the bucket's centre, `other`.

    The centre is the member with the most collisions across all buckets. Among edited copies of a
    text, this is the least edited copy, which most of the others are similar to.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("node").alias("size")).where("size > 1")
    )
    n_collisions = F.sum(col("size") - 1).over(Window.partitionBy("node"))
    members = lookup_join(entries, shared_buckets, ["bucket"], "inner").withColumn(
        "mates", n_collisions
    )
    members = materialize(members, "bucket-members")
    centres = members.groupBy("bucket").agg(
        F.max(struct("mates", "node"))["node"].alias("other")
    )
    edges = lookup_join(members, centres, ["bucket"], "inner").where("node != other")
    return materialize(edges.select("bucket", "node", "other"), "spokes")


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute and store shingle sets for `candidates` only, as sets are larger than texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in split_text_batches(batches, _TEXT_BATCH_BYTES):
            sets = shingle_sets(texts["text"].to_pylist(), width)
            yield pa.record_batch(
                {"node": texts["node"], "shingles": _to_list_array(sets)}
            )

    keys = materialize_keys(
        candidates.select("doc_id", "text_hash", "node"), "candidates"
    )
    texts = docs.join(keys, document_join_condition(docs, keys)).select(
        keys["node"], docs["text"].cast("binary").alias("text")
    )
    sets = texts.distinct().mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )
    return materialize(sets, "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the pairs (`node`, `other`) whose exact Jaccard similarity is at least `similarity`."""
    other_sets = sets.selectExpr("node AS other", "shingles AS other_shingles")
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    numerator, denominator = similarity.as_integer_ratio()
    return (
        pairs.join(sets, "node")
        .join(other_sets, "other")
        .where((numerator + denominator) * intersection_size >= numerator * total_size)
        .select("node", "other")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-centre members of each bucket in which they span several components."""
    members = _with_component(star_edges, roots)
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    unresolved = lookup_join(
        members, bucket_flags.where("mixed"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "component").distinct()


def _merge_components(
    roots: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Verify the candidate `pairs` and merge the components they connect.

    Each node's most promising pairs are verified first. One edge makes all others between the same
    two components redundant, so only pairs in different components enter the next, larger pass.
    """
    pair_rank = row_number().over(
        Window.partitionBy("node").orderBy("least_difference", "other")
    )
    quota = _FIRST_QUOTA
    while not (
        pairs := materialize(pairs.withColumn("turn", pair_rank), "open-pairs")
    ).isEmpty():
        within_quota = col("turn") <= quota
        new_edges = materialize(
            _confirmed(pairs.where(within_quota), sets, similarity), "bridges"
        )
        if not new_edges.isEmpty():
            roots = connected_components(new_edges.union(roots))
        if pairs.where(~within_quota).isEmpty():
            break
        other_roots = roots.selectExpr("node AS other", "root AS other_root")
        pending = _with_component(pairs.where(~within_quota), roots).join(
            other_roots, "other", "left"
        )
        pairs = pending.where("component != coalesce(other_root, other)").select(
            pairs.columns
        )
        quota *= _FIRST_QUOTA
    return roots


def _assign_group_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Label every row with the minimum `doc_id` of its group."""
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id"))
    )
    nodes = _with_component(nodes, roots)
    group_ids = nodes.groupBy("component").agg(F.min("least_id").alias("group_id"))
    digest_groups = lookup_join(nodes, group_ids, ["component"]).select(
        "digest", "group_id"
    )
    return lookup_join(sketches, digest_groups, ["digest"]).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(group_id, doc_id) AS component_id",
        "doc_id <=> coalesce(group_id, doc_id) AS kept",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(docs, threshold=0.85).drop("text_hash")
