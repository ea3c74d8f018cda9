"""Weighted source mixing, using hash thresholds instead of a global sort.

Every document gets a deterministic hash. Each source is repeated for as many full epochs as fit in
its target, and the remainder is sampled from the documents whose hash is below a threshold. The
threshold is found with histograms of word counts by hash bucket, refining only the boundary bucket.
Thresholds grow with the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from touchline.errors import InputError
from touchline.llm.corpus import read_corpus
from touchline.operators.numbering import add_row_numbers
from touchline.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_PLAN_COLUMNS = ["share", "source", "source_size", "target", "epochs"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name; the key None matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles `pattern` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        weight = lit(list(map(float, pattern)))[
            (col("place") % len(pattern)).cast("int")
        ]
        return add_row_numbers(flagged, ["unnamed", "source"], "place").withColumn(
            "weight", weight
        )

    return add_weights


class Mixture:
    """Weighted mixes of `docs` (`doc_id`, `source`, `text`) for one or more word budgets.

    Each value in `shares` is a budget, as a multiple of the total word count, and is allocated to
    sources by weight. A source is capped at `max_epochs` epochs, and its shortfall is redistributed
    to the others. The words sampled from a source differ from its target by at most half the size
    of the document at the threshold.

    A null source is treated as a regular source. Null and empty texts have size 0, and long texts
    are not truncated. Rows with the same id and text have the same hash and are sampled together,
    as one document. Empty input gives an empty mix. Extra columns do not affect sampling, whatever
    their names. Results depend on `seed` but not on partitioning or row order.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        shares: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if not shares or min(shares) < 0 or max_epochs < 1:
            raise InputError(
                "a mix needs a budget that is not negative, and at least one epoch"
            )
        self.docs = docs
        self.draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
        )
        size = regexp_count(coalesce("text", lit("")), lit(_WORD)).cast("long")
        self.sizes = materialize(
            docs.select(
                "doc_id", "source", size.alias("size"), self.draw.alias("draw")
            ),
            "sizes",
        )
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = weight_fn(materialize(totals, "sources"))
        self.thresholds = _find_hash_thresholds(
            self.sizes, _compute_targets(sources, set(shares), max_epochs)
        )

    def report(self) -> DataFrame:
        """Return `size`, `copies` and source statistics for each budget `share` and input row."""
        return self._with_copies(self.sizes).select(
            "share", "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self, share: float = 1.0) -> DataFrame:
        """Return the mix for one of the budgets, with each input row repeated `copies` times."""
        rows = self.docs.select(
            struct("*").alias("row"), "source", self.draw.alias("draw")
        )
        planned = self._with_copies(rows).where(col("share") == share)
        return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
        return _join_plan(df, self.thresholds).withColumn("copies", copies)


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the materialized `plan` on `source`, using null-safe equality.

    Spark broadcasts the plan if it is small, and otherwise splits the skewed partitions.
    """
    renamed_plan = plan.withColumnRenamed("source", "planned")
    return df.join(renamed_plan, expr("source <=> planned")).drop("planned")


def _compute_targets(
    sources: DataFrame, shares: set[float], max_epochs: int
) -> DataFrame:
    """Compute the `target`, full `epochs` and remaining words (`wanted`) per source and budget."""
    max_words = col("source_size") * max_epochs
    budgets = [
        struct(
            lit(float(share)).alias("share"),
            least(
                max_words,
                sources.weight * _solve_words_per_weight(sources, share, max_words),
            ).alias("target"),
        )
        for share in sorted(shares)
    ]
    return (
        sources.select("source", "source_size", inline(array(*budgets)))
        .withColumn(
            "epochs", expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("wanted", expr("target - epochs * source_size"))
    )


def _solve_words_per_weight(
    sources: DataFrame, share: float, max_words: Column
) -> float:
    """Increase the words per unit of weight until no additional source reaches `max_words`."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            # Sum as decimals so that the result does not depend on row order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (share * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= rate
        ):
            return rate
        rate = next_rate


def _find_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each target's threshold by narrowing its hash range (`low` to `high`) to one hash."""
    full_range = {"low": lit(0).cast("long"), "high": lit(2**_HASH_BITS - 1)}
    bounds = targets.withColumns(full_range | {"words": col("source_size")})
    bounds = materialize(bounds, "thresholds")
    is_unresolved = expr("wanted > 0 AND low < high")
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if bounds.where(is_unresolved).isEmpty():
            break
        narrowed = _find_boundary_bucket(sizes, bounds.where(is_unresolved), shift)
        bounds = materialize(
            bounds.where(~is_unresolved).unionByName(narrowed), "thresholds"
        )
    return bounds.selectExpr(
        *_PLAN_COLUMNS, "if(2 * wanted > words, high + 1, low) AS threshold"
    )


def _find_boundary_bucket(sizes: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """Return the bucket of each hash range in which the cumulative word count reaches `wanted`."""
    histogram = (
        _join_plan(sizes.where("size > 0"), bounds)
        .where("draw BETWEEN low AND high")
        .groupBy(*_PLAN_COLUMNS, "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
            F.sum("size").alias("words"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("share", "source").orderBy("bucket")
    )
    remaining = histogram.withColumn(
        "wanted", col("wanted") - (running_total - col("words"))
    )
    return remaining.where("wanted > 0 AND wanted <= words").drop("bucket")


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture the size of the corpus, with source weights cycling through 5, 2 and 1."""
    return Mixture(docs, repeating_weights((5, 2, 1)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words the standard mixture samples per document, with its source's target."""
    report = standard_mixture(read_corpus(spark, data_dir, "documents")).report()
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )
