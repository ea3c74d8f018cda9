"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_MAX_SALTED_KEYS = 1000
_ROWS_PER_SALT = 32


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join does not broadcast pages or parsed tables.

    Spark would use their on-disk size as its estimate, but they are at least 20x larger in memory.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, allowing AQE to split hot keys.

    AQE splits a skewed partition only if both sides of the join read directly from their own
    shuffle. A table just aggregated by the join keys does not, so a plain join would leave all
    rows of a hot key in one task. Null-safe equality is hashed differently, which forces that
    shuffle on both sides. Null keys still never match. Spark broadcasts `lookup_df` instead if it
    is below the session's broadcast threshold.
    """
    key_aliases = {key: f"_wanted_{key}" for key in keys}
    aliased_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return df.join(aliased_df, expr(condition), how).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    payload_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "left",
) -> DataFrame:
    """Join narrow rows to one large payload per key, such as a parsed table, salting hot keys.

    AQE detects skew from a join's input size, but here the skew is in the output. Rows of a hot key
    are therefore salted by hashing their unique `id_col`, and the payload is replicated for each
    salt. Only the 1,000 most frequent keys are salted, which bounds the broadcast; any other key
    has less than 0.1% of the rows and is joined unsalted.
    """
    keys = list(keys)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = df.groupBy(keys).count().where(col("count") > _ROWS_PER_SALT)
    hot_keys = broadcast(
        frequent_keys.orderBy(desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(count / {_ROWS_PER_SALT}), {4 * n_partitions}) AS _shares",
        )
    )
    n_salts = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(id_col), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = payload_df.join(hot_keys, keys, "left").withColumn(
        "_salt", all_salts
    )
    return salted_df.join(never_broadcast(replicated_df), [*keys, "_salt"], how).drop(
        "_shares", "_salt"
    )
