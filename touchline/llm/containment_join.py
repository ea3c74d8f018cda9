"""An exact set-containment join of many token sets against a table of templates.

Applies the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), using only built-in Spark functions.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from touchline.errors import InputError
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize


def containment_join(
    entries: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Join blocks to templates where the block has at least `threshold` of the template's tokens.

    `entries` has `block` and `token` columns and is scanned twice; `templates` has `template` and
    `token`. Tokens are deduplicated and sorted by ascending frequency across all blocks. A matching
    block and template must then share a token in their prefixes, so only prefix tokens are joined
    (prefix filtering). Returns `block`, `template`, the `shared` tokens and `containment`. Neither
    table is collected to the driver, and the template side is broadcast only if Spark considers it
    small enough.
    """
    if not 0 < threshold <= 1:
        raise InputError("the threshold must be in (0, 1]")
    counts = entries.groupBy("token").count()
    vocab = (
        templates.select("token")
        .distinct()
        .join(counts, "token", "left")
        .fillna(0, "count")
    )
    vocab = materialize(vocab, "token-order")

    def collect_tokens(df: DataFrame, key: str, alias: str) -> DataFrame:
        tokens = sort_array(collect_set(struct("count", "token")))["token"]
        return (
            lookup_join(df, vocab, ["token"], "inner")
            .groupBy(key)
            .agg(tokens.alias(alias))
        )

    min_overlap = ceil(size("wanted") * lit(Decimal(str(threshold)))).cast("int")
    template_sets = collect_tokens(templates, "template", "wanted").withColumn(
        "needed", min_overlap
    )
    template_sets = materialize(template_sets, "templates")
    min_tokens = template_sets.agg(F.min("needed")).first()[0] or 1
    block_sets = collect_tokens(entries, "block", "tokens").where(
        size("tokens") >= min_tokens
    )
    block_sets = materialize(block_sets, "block-tokens")

    postings = template_sets.selectExpr(
        "template",
        "needed",
        "size(wanted) AS n_wanted",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (place, token)",
    )
    probes = block_sets.selectExpr(
        "block",
        "size(tokens) AS n_tokens",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_tokens} + 1)) AS (own_place, token)",
    )
    size_filter = "n_tokens >= needed"
    prefix_filter = "own_place <= n_tokens - needed"
    max_remaining_overlap = expr(
        "min(least(n_wanted - place, n_tokens - own_place) - 1)"
    )
    candidates = (
        lookup_join(probes, postings, ["token"], "inner")
        .where(f"{size_filter} AND {prefix_filter}")
        .groupBy("block", "template", "needed")
        .agg((count("*") + max_remaining_overlap).alias("possible"))
        .where("possible >= needed")
        .select("block", "template")
    )
    return (
        lookup_join(
            candidates.join(block_sets, "block"), template_sets, ["template"], "inner"
        )
        .withColumn("shared", array_intersect("wanted", "tokens"))
        .where("size(shared) >= needed")
        .selectExpr(
            "block", "template", "shared", "size(shared) / size(wanted) AS containment"
        )
    )
