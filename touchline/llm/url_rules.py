"""Association rules over URL tokens: mined by FP-growth, matched through an inverted index."""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from touchline.errors import InputError
from touchline.llm.corpus import lower_ascii, materialize_keys
from touchline.operators.joins import salted_join, lookup_join
from touchline.operators.partitions import spread
from touchline.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Rule tables up to this size, measured as JSON, are broadcast.
_BROADCAST_BYTES = 2**25


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first :// up to /, ? or #; empty if absent."""
    return lower_ascii(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ? or #; empty if absent."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL as `host:word`, `path:word` and `query:word`."""

    def tokenize(prefix: str, group: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.9,
    basket_tokens: int = 8,
) -> DataFrame:
    """Mine the token itemsets that predict blocking from all rows of `url` and `blocked`.

    The blocked URLs a rule matches must number at least `min_count` and make up at least
    `min_support` of all labelled URLs and `min_confidence` of all URLs it matches. Rules that are
    supersets of another rule are dropped. FP-growth only gets the `basket_tokens` most predictive
    tokens of each blocked URL, since its output doubles with each extra token. Longer URLs are also
    mined in full, level by level, so `basket_tokens` only divides the work between the two methods
    and never changes the rules.

    Returns `tokens`, `support`, `confidence` and `anchor`, the rule's rarest token. Rows with a
    null URL or label are ignored, and duplicate rows count once. Without labels the result is empty.
    """
    if not (0 < min_support <= 1 and 0 < min_confidence <= 1):
        raise InputError("support and confidence must lie in (0, 1]")
    examples = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = materialize(
        examples.withColumn("words", url_tokens(col("url"))), "url-examples"
    )
    n_examples, n_blocked = examples.agg(count("*"), count_if("blocked")).first()
    min_blocked = max(min_count, math.ceil(min_support * n_examples))

    occurrences = examples.select("url", "blocked", explode("words").alias("token"))
    frequent = (
        occurrences.groupBy("token")
        .agg(*_count_aggregates())
        .where(col("n_blocked") >= min_blocked)
    )
    frequent = materialize(frequent, "frequent-tokens")
    ranked_tokens = sort_array(
        collect_list(expr("struct(-n_blocked / n_fitted, token)"))
    )
    baskets = (
        lookup_join(occurrences.where("blocked"), frequent, ["token"], "inner")
        .groupBy("url")
        .agg(ranked_tokens["token"].alias("words"))
    )
    baskets = materialize(baskets.select("words"), "baskets")
    fp_growth = FPGrowth(minSupport=min(1.0, (min_blocked - 0.5) / max(1, n_blocked)))
    model = fp_growth.fit(
        baskets.select(F.slice("words", 1, basket_tokens).alias("items"))
    )
    count_itemsets = partial(_count_frequent_itemsets, examples, frequent, min_blocked)
    itemset_dfs = [
        count_itemsets(model.freqItemsets.select(sort_array("items").alias("tokens")))
    ]

    confidence = col("n_blocked") / col("n_fitted")
    long_baskets = baskets.where(size("words") > basket_tokens)
    if not long_baskets.isEmpty():
        itemset_dfs += _grow_itemsets(
            long_baskets.distinct(),
            frequent,
            count_itemsets,
            confidence < min_confidence,
        )
    support = col("n_blocked") / max(1, n_examples)
    rules = materialize(
        reduce(DataFrame.unionByName, itemset_dfs)
        .where(confidence >= min_confidence)
        .select(
            "tokens", "anchor", support.alias("support"), confidence.alias("confidence")
        )
        .distinct(),
        "confident-rules",
    )
    subset_matches = match_rules(rules.select(col("tokens").alias("words")), rules)
    redundant = subset_matches.where("words != tokens").select(
        col("words").alias("tokens")
    )
    return materialize(rules.join(redundant, "tokens", "left_anti"), "url-rules")


def _count_frequent_itemsets(
    examples: DataFrame, frequent: DataFrame, least: int, itemsets: DataFrame
) -> DataFrame:
    """Add each itemset's anchor, count its matches on full URLs and keep the frequent itemsets."""
    candidates = (
        itemsets.withColumn("token", explode("tokens"))
        .join(frequent, "token")
        .groupBy(itemsets.columns)
        .agg(F.min(struct("n_fitted", "token"))["token"].alias("anchor"))
    )
    matches = match_rules(
        spread(examples, "url"), materialize(candidates, "candidate-rules")
    )
    counts = matches.groupBy(candidates.columns).agg(*_count_aggregates())
    return materialize(counts.where(col("n_blocked") >= least), "counted-rules")


def _grow_itemsets(
    baskets: DataFrame,
    frequent: DataFrame,
    count_itemsets: Callable[[DataFrame], DataFrame],
    is_low_confidence: Column,
) -> Iterator[DataFrame]:
    """Yield the itemsets in `baskets` that may be minimal rules, with counts, level by level.

    Every proper subset of a minimal rule is frequent but has low confidence, and each of its tokens
    excludes an allowed URL that the other tokens match. Tokens that always co-occur are therefore
    never combined.
    """
    n_allowed = col("n_fitted") - col("n_blocked")
    level = frequent.withColumn("tokens", array("token")).withColumnRenamed(
        "token", "anchor"
    )
    yield level
    while not (subsets := level.where(is_low_confidence)).isEmpty():
        candidates = (
            match_rules(spread(baskets, "words"), subsets)
            .withColumn("token", explode(array_except("words", "tokens")))
            .groupBy(sort_array(array_append("tokens", col("token"))).alias("tokens"))
            .agg(
                count_distinct("token").alias("n_parts"),
                F.min(n_allowed).alias("to_beat"),
            )
            .where("n_parts = size(tokens)")
        )
        level = (
            count_itemsets(candidates.drop("n_parts"))
            .where(n_allowed < col("to_beat"))
            .drop("to_beat")
        )
        yield level


def _count_aggregates() -> list[Column]:
    return [count("*").alias("n_fitted"), count_if("blocked").alias("n_blocked")]


def match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join `rows` to each rule whose `tokens` are a subset of the row's `words`.

    A rule is indexed by its anchor only, so it is checked at most once per row, and a common
    token such as `host:com` produces very few candidates.
    """
    probes = rows.withColumn("anchor", explode("words"))
    return join_rules(probes, rules, "anchor").where(
        "size(array_except(tokens, words)) = 0"
    )


def join_rules(probes: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Join `probes` to `rules` on a potentially skewed `key`, such as a host or a token.

    The rules are broadcast if their measured size allows it, which avoids shuffling the probes.
    Otherwise, probes with no matching rule key are dropped before the shuffle and hot keys are
    salted.
    """
    n_bytes = rules.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if n_bytes <= _BROADCAST_BYTES:
        return probes.join(broadcast(rules), key)
    rule_keys = materialize_keys(
        rules.select(xxhash64(key).alias("key_hash")).distinct(), "rule-keys"
    )
    candidates = probes.join(rule_keys, xxhash64(key) == col("key_hash"), "left_semi")
    hashed_probes = candidates.withColumn("probe", xxhash64(*probes.columns))
    return salted_join(hashed_probes, rules, [key], "probe", "inner").drop("probe")
