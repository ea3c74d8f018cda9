"""Word-level fuzzy name matching that avoids comparing all names that share a frequent word.

A name is an array of `words`. A % in a word is a wildcard for letters omitted in an abbreviation,
as in 'nott%ham' or 'eve%'.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from touchline.operators.joins import lookup_join
from touchline.scratch import materialize

# Costs of an abbreviation, a prefix match and no match. A typo costs 2 or 3, by edit distance.
ABBREVIATED, BEGINNING, UNMATCHED = 1, 4, 5

# Words are blocked on their leading letters with up to two deletions (symmetric delete), and on
# their prefixes. The stem only bounds the number of keys; full words are compared afterwards.
_STEM_SQL = "left(replace({0}, '%', ''), 12)"
_DELETION_VARIANTS_SQL = """array_distinct(flatten(transform({0}, stem -> transform(
    sequence(0, length(stem)), at -> left(stem, at) || substr(stem, at + 2)
))))"""


def _word_cost_sql(word: str, known_word: str) -> str:
    """Build SQL for the cost of matching two words, or null. Allows one edit per four letters."""
    stripped = f"replace({word}, '%', '')"
    known_stripped = f"replace({known_word}, '%', '')"
    distance = f"levenshtein({stripped}, {known_stripped}, 2)"
    is_anagram = (
        f"sort_array(split({stripped}, '')) = sort_array(split({known_stripped}, ''))"
    )
    return f"""CASE
        WHEN {stripped} = {known_stripped} THEN 0
        WHEN {stripped} RLIKE '^[0-9]+$' THEN NULL
        WHEN {known_stripped} LIKE {word} OR {stripped} LIKE {known_word} THEN {ABBREVIATED}
        WHEN {distance} > 0 AND (4 * {distance} <= greatest(len({stripped}), len({known_stripped})) OR {is_anagram})
        THEN 1 + {distance}
        WHEN startswith({known_stripped}, {stripped}) THEN {BEGINNING} END"""


def _build_word_blocking_keys(
    words: DataFrame, word_col: str, is_known: bool
) -> DataFrame:
    """Build blocking keys from each word's deletion variants, its prefixes, and itself as a prefix.

    The sorted letters are also a key, since even a short word may contain a transposition.
    """
    single_deletions = _DELETION_VARIANTS_SQL.format("array(stem)")
    prefix_marker, probe_marker = ("<", ">") if is_known else (">", "<")
    keys = f"""concat(
        if(length(stem) < 8, {single_deletions}, {_DELETION_VARIANTS_SQL.format(single_deletions)}),
        array('=' || array_join(sort_array(split(replace({word_col}, '%', ''), '')), '')),
        transform(sequence(1, length(stem)), n -> '{prefix_marker}' || left(stem, n)),
        array('{probe_marker}' || left(substring_index({word_col}, '%', 1), 12))
    )"""
    stems = words.selectExpr(word_col, f"{_STEM_SQL.format(word_col)} AS stem")
    return stems.selectExpr(word_col, f"explode({keys}) AS key")


def generate_candidate_pairs(query_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return (`words`, `known_words`) pairs in which every word on one side could have a match.

    If every word of a name has a match, so does its rarest word. Each name is therefore joined on
    that word alone, so a suffix shared by thousands of names does not generate candidate pairs.
    """
    query_words = query_df.selectExpr("words", "explode(words) AS word")
    known_words = known_df.selectExpr(
        "known_words", "explode(known_words) AS known_word"
    )
    query_counts = query_words.groupBy("word").agg(count("*").alias("n_asked"))
    known_counts = known_words.groupBy("known_word").agg(count("*").alias("n_known"))
    similar_words = materialize(
        _build_word_blocking_keys(query_counts, "word", is_known=False)
        .join(
            _build_word_blocking_keys(known_counts, "known_word", is_known=True).hint(
                "merge"
            ),
            "key",
        )
        .select("word", "known_word")
        .distinct()
        .where(f"{_word_cost_sql('word', 'known_word')} IS NOT NULL")
        .join(query_counts, "word")
        .join(known_counts, "known_word"),
        "alike-words",
    )

    def join_on_rarest_word(
        df: DataFrame, name_col: str, word_col: str, count_col: str
    ) -> DataFrame:
        match_counts = similar_words.groupBy(word_col).agg(
            F.sum(count_col).alias("reach")
        )
        rarest = F.min(struct(coalesce("reach", lit(0)), word_col))[word_col].alias(
            word_col
        )
        return (
            lookup_join(df, match_counts, [word_col])
            .groupBy(name_col)
            .agg(rarest)
            .join(similar_words, word_col)
        )

    forward_pairs = join_on_rarest_word(query_words, "words", "word", "n_known").join(
        known_words, "known_word"
    )
    reverse_pairs = join_on_rarest_word(
        known_words, "known_words", "known_word", "n_asked"
    ).join(query_words, "word")
    return (
        forward_pairs.unionByName(reverse_pairs)
        .select("words", "known_words")
        .distinct()
    )


def find_word_matches(query_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Score the candidate pairs on all their words and drop conflicting pairs.

    Only one of the two names may have unmatched words: 'bristol rovers' does not match
    'bristol city'. Adds the `costs` of the query words (null if unmatched), the number of unmatched
    words on either side as `left_over`, and the total `cost`.
    """
    cost_sql = _word_cost_sql("word", "known")
    return (
        generate_candidate_pairs(query_df, known_df)
        .selectExpr(
            "*",
            f"transform(words, word -> array_min(transform(known_words, known -> {cost_sql})))"
            " AS costs",
            f"size(filter(known_words, known -> forall(words, word -> {cost_sql} IS NULL))) AS dropped",
        )
        .withColumn("added", expr("size(costs) - size(array_compact(costs))"))
        .where("added = 0 OR dropped = 0")
        .selectExpr(
            "words",
            "known_words",
            "costs",
            "added + dropped AS left_over",
            f"aggregate(costs, {UNMATCHED} * dropped, (sum, one) -> sum + nvl(one, {UNMATCHED}))"
            " AS cost",
        )
    )
