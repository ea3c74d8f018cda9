"""Approximate nearest neighbour search by inner product, over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Only centroids are held in memory, as a graph. Every vector is
assigned to its nearest list, and replicated to others if it lies near their boundary. A query
probes the lists whose centroids are within a ratio of the distance to its nearest centroid.
Neighbouring lists are packed into shards of bounded size, which are cogrouped with query blocks.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    expr,
    flatten,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from touchline.errors import InputError
from touchline.llm.arrays import to_list_array, offsets, expand_ranges
from touchline.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_squared_distances,
    augment_queries,
    augment_vectors,
)
from touchline.llm.corpus import read_corpus
from touchline.llm.vector_scan import top_k_neighbours, list_members, to_matrix
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize

log = logging.getLogger(__name__)

# `loss` is the negated score, so sorting the structs in ascending order puts the best match first.
_TOP_K_SCHEMA = "query_id bigint, best array<struct<loss double, vec_id bigint>>"
_MERGE_GROUPS = 256
_SAMPLE_ROWS_PER_LIST = 8
_BATCH_ROWS = 512


class Tuning(NamedTuple):
    """Search parameters, with the recall and fraction of rows scored per query on a sample."""

    scored_share: float
    recall: float
    ratio: float
    replicas: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_non_zero = exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite & is_non_zero)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


class VectorIndex:
    """An index of all valid rows of `vectors` (`vec_id`, `embedding`).

    Centroids are fitted on at most `sample_rows` rows and `sample_bytes` of doubles, targeting
    about `list_rows` rows per list; a larger table needs a larger sample to keep lists that short.
    A vector is assigned to up to `replicas` lists whose squared distance is within `slack` times
    the minimum. A list larger than `shard_rows` is split across shards, so no task holds many more
    vectors than that. `pairs_scored` counts the inner products computed by searches.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are excluded as both candidates and queries. Shorter vectors are zero-padded. Ties go to
    the smaller id. Rows that share an id count as one candidate, and one query, using their best
    score. An empty index returns no results, and extra columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        list_rows: int = 128,
        replicas: int = 4,
        slack: float = 1.1,
        sample_rows: int = 50_000,
        sample_bytes: int = 2**27,
        shard_rows: int = 32_768,
    ):
        vectors = filter_valid_vectors(vectors)
        norm = aggregate("embedding", lit(0.0), hypot)
        n_rows, width, max_norm = vectors.agg(
            count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        self.width, max_norm = width or 1, max_norm or 1.0
        self.n_rows, self.replicas = n_rows, replicas
        self.pairs_scored = vectors.sparkSession.sparkContext.accumulator(0)

        sample = _sample_vectors(
            vectors, min(sample_rows, max(1, sample_bytes // (8 * self.width)))
        )
        points = augment_vectors(to_matrix(sample["embedding"], self.width), max_norm)
        n_lists = max(
            1, min(math.ceil(n_rows / list_rows), len(points) // _SAMPLE_ROWS_PER_LIST)
        )
        self.graph = CentroidGraph(
            fit_balanced_centroids(points, n_lists) if n_rows else np.eye(1, 2)
        )

        assign = partial(
            _assign_vectors, self.graph, self.width, max_norm, replicas, slack
        )
        self.postings = materialize(
            vectors.withColumn("lists", _list_ids_column(assign)), "vector-postings"
        )
        rank_counts = (
            self.postings.select(posexplode("lists"))
            .groupBy("pos", "col")
            .count()
            .toArrow()
        )
        posting_counts = np.zeros((replicas, len(self.graph.centroids)), np.int64)
        posting_counts[rank_counts["pos"], rank_counts["col"]] = rank_counts["count"]
        # Row r holds the list sizes when each vector is limited to its r + 1 nearest lists.
        self.sizes = posting_counts.cumsum(axis=0)
        self.layout = _pack_lists_into_shards(self.sizes[-1], shard_rows)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        sample_rows: int = 200,
    ) -> Tuning:
        """Find the cheapest pruning ratio and replica count that reach `target_recall`.

        Ground truth is computed by brute force for up to `sample_rows` queries. For each replica
        count, the ratio is increased until the probed lists contain enough of the true neighbours.
        Replicas let a query probe fewer lists, but make the lists longer and are scored once per
        list; on unclustered data they cost more than they save.
        """
        sample = _sample_vectors(filter_valid_vectors(queries), sample_rows)
        scan = partial(_scan_brute_force, sample, self.width, k)
        ground_truth = _merge_top_k(self.postings.mapInArrow(scan, _TOP_K_SCHEMA), k)
        neighbours = self.postings.join(broadcast(ground_truth), "vec_id").select(
            "query_id", "lists"
        )
        neighbours = neighbours.distinct().collect()
        if not neighbours:
            return Tuning(0.0, 1.0, 1.0, 1)
        points = augment_queries(to_matrix(sample["embedding"], self.width))
        row_by_id = {
            query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
        }
        distance_ratios = pairwise_squared_distances(points, self.graph.centroids)
        distance_ratios /= distance_ratios.min(axis=1, keepdims=True)

        def tune_ratio(replicas: int) -> Tuning:
            targets = [
                (row_by_id[query_id], lists[:replicas])
                for query_id, lists in neighbours
            ]
            required_ratios = [
                distance_ratios[row, lists].min() for row, lists in targets
            ]
            ratio = float(np.quantile(required_ratios, target_recall, method="higher"))
            while True:
                routes = [self.graph.route(point, ratio) for point in points]
                probed = [set(route.tolist()) for route in routes]
                recall = np.mean(
                    [not probed[row].isdisjoint(lists) for row, lists in targets]
                )
                if recall >= target_recall:
                    mean_scored = np.mean(
                        [self.sizes[replicas - 1, route].sum() for route in routes]
                    )
                    return Tuning(
                        float(mean_scored / self.n_rows), float(recall), ratio, replicas
                    )
                ratio += max(0.1 * (ratio - 1), 1e-6)

        return min(map(tune_ratio, range(1, self.replicas + 1)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float | None = None,
        replicas: int | None = None,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Find each query's `k` approximate nearest neighbours, excluding the query itself.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact inner product). Each
        vector is searched in its first `replicas` lists, by default all. If `ratio` is None, both
        are calibrated first. The ratio is increased for a query with fewer than `k` candidates.
        """
        if k < 1 or (ratio is not None and ratio < 1):
            raise InputError("a search needs k and a pruning ratio of at least 1")
        if ratio is None:
            *_, ratio, replicas = tuning = self.calibrate(queries, k)
            log.info("Searching with %s", tuning)
        primary_counts = (
            self.postings.groupBy(col("lists")[0])
            .agg(count_distinct("vec_id"))
            .collect()
        )
        route = partial(
            _route_queries, self.graph, self.width, ratio, dict(primary_counts), k + 1
        )
        routed = materialize(
            filter_valid_vectors(queries).withColumn("lists", _list_ids_column(route)),
            "routed",
        )

        sharded_queries = self._by_shard(routed, everywhere=True)
        block_counts = sharded_queries.groupBy("shard").agg(
            ceil(count("*") / block_rows).alias("n_blocks")
        )
        block_counts = materialize(block_counts, "query-blocks")

        def group_by_block(df: DataFrame, block: str) -> GroupedData:
            joined = lookup_join(df, block_counts, ["shard"], "inner")
            return joined.selectExpr(*df.columns, f"{block} AS block").groupBy(
                "shard", "block"
            )

        query_groups = group_by_block(
            sharded_queries, "pmod(xxhash64(vec_id), n_blocks)"
        )
        active_postings = self.postings.withColumn(
            "lists", F.slice("lists", 1, replicas or self.replicas)
        )
        sharded_postings = self._by_shard(active_postings, everywhere=False)
        cogrouped = query_groups.cogroup(
            group_by_block(sharded_postings, "explode(sequence(0L, n_blocks - 1))")
        )
        scan = partial(_scan_shard, self.width, k, self.pairs_scored)
        return _merge_top_k(
            cogrouped.applyInArrow(
                lambda left, right: scan(left, right), _TOP_K_SCHEMA
            ),
            k,
        )

    def _by_shard(self, df: DataFrame, everywhere: bool) -> DataFrame:
        schema = f"{df.schema.toDDL()}, shard bigint"
        salted = df.withColumn(
            "salt", shiftrightunsigned(xxhash64("vec_id", "embedding"), 1)
        )
        return salted.mapInArrow(
            partial(_replicate_to_shards, self.layout, everywhere), schema
        )


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.RecordBatch:
    """Collect the distinct rows with the smallest hashes, prefiltering to limit the shuffle."""
    row_hash = shiftrightunsigned(xxhash64("vec_id", "embedding"), 1)
    n_distinct = vectors.agg(approx_count_distinct(row_hash)).first()[0]
    sampled = vectors.where(
        row_hash <= 2.0**63 * (2 * n_rows + 20) / max(1, n_distinct)
    ).distinct()
    return _to_record_batch(sampled.orderBy(row_hash).limit(n_rows).toArrow())


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _list_ids_column(selector: partial) -> Column:
    @arrow_udf("array<int>")
    def choose_lists(vectors: pa.Array) -> pa.Array:
        lists = selector(vectors)
        return to_list_array(
            offsets(list(map(len, lists))), np.concatenate(lists).astype(np.int32)
        )

    return choose_lists("embedding")


def _assign_vectors(
    graph: CentroidGraph,
    width: int,
    longest: float,
    replicas: int,
    slack: float,
    vectors: pa.Array,
) -> list[np.ndarray]:
    return graph.assign(
        augment_vectors(to_matrix(vectors, width), longest), replicas, slack
    )


def _route_queries(
    graph: CentroidGraph,
    width: int,
    ratio: float,
    homes: dict[int, int],
    enough: int,
    queries: pa.Array,
) -> list[np.ndarray]:
    sizes = np.array([homes.get(list_id, 0) for list_id in range(len(graph.centroids))])
    enough = min(enough, sizes.sum())

    def route_query(point: np.ndarray) -> np.ndarray:
        query_ratio = ratio
        while sizes[lists := graph.route(point, query_ratio)].sum() < enough:
            query_ratio += max(query_ratio - 1, 0.01)
        return lists

    return [route_query(point) for point in augment_queries(to_matrix(queries, width))]


def _pack_lists_into_shards(sizes: np.ndarray, shard_rows: int) -> np.ndarray:
    """Return each list's first shard and shard count, packing adjacent lists into one shard."""
    layout = np.zeros((2, len(sizes)), np.int64)
    shard = 0
    shard_size = 0
    for list_id, size in enumerate(sizes):
        if shard_size and shard_size + size > shard_rows:
            shard, shard_size = shard + 1, 0
        layout[:, list_id] = shard, max(1, math.ceil(size / shard_rows))
        shard = shard + layout[1, list_id] - 1
        shard_size = shard_size + size
    return layout


def _replicate_to_shards(
    layout: np.ndarray, everywhere: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to the shards that hold its lists.

    If a list spans several shards, the row goes to all of them when `everywhere` is set, and
    otherwise to one chosen by its salt.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            list_ids = rows["lists"].flatten().to_numpy()
            row_idx = np.repeat(np.arange(rows.num_rows), rows["lists"].value_lengths())
            first_shard, n_shards = layout[:, list_ids]
            if everywhere:
                entry_idx, shard = expand_ranges(first_shard, n_shards)
                list_ids = list_ids[entry_idx]
                row_idx = row_idx[entry_idx]
            else:
                shard = first_shard + rows["salt"].to_numpy()[row_idx] % n_shards
            order = np.argsort(shard * _BATCH_ROWS + row_idx, kind="stable")
            shard_row_keys, n_lists = np.unique(
                shard * _BATCH_ROWS + row_idx, return_counts=True
            )
            copies = rows.select(["vec_id", "embedding"]).take(
                shard_row_keys % _BATCH_ROWS
            )
            copies = copies.append_column(
                "lists", to_list_array(offsets(n_lists), list_ids[order])
            )
            yield copies.append_column("shard", pa.array(shard_row_keys // _BATCH_ROWS))


def _scan_shard(
    width: int,
    k: int,
    pairs_scored: Accumulator,
    queries: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    queries = _to_record_batch(queries)
    candidates = _to_record_batch(candidates)
    query_rows = list_members(queries["lists"])
    candidate_rows = list_members(candidates["lists"])
    blocks = [
        (rows, candidate_rows[list_id])
        for list_id, rows in query_rows.items()
        if list_id in candidate_rows
    ]
    pairs_scored.add(sum(len(rows) * len(columns) for rows, columns in blocks))
    return pa.table(top_k_neighbours(queries, candidates, blocks, width, k))


def _scan_brute_force(
    queries: pa.RecordBatch, width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for candidates in batches:
        all_pairs = np.arange(queries.num_rows), np.arange(candidates.num_rows)
        yield top_k_neighbours(queries, candidates, [all_pairs], width, k)


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial top-k results in two stages to keep aggregation groups small."""
    sorted_results = sort_array(flatten(collect_list("best"))).alias("best")
    distinct_top_k = expr(
        f"transform(slice(array_distinct(best.vec_id), 1, {k}),"
        " id -> best[int(array_position(best.vec_id, id)) - 1])"
    )
    salt = pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("some")
    merged = partial_results.select("*", salt)
    for keys in (["query_id", "some"], ["query_id"]):
        merged = (
            merged.groupBy(keys).agg(sorted_results).withColumn("best", distinct_top_k)
        )
    return merged.select("query_id", posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)
