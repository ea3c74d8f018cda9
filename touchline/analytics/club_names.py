"""Resolve club names in injury reports and opponent columns to team ids using fuzzy matching.

Each spelling is compared with known names on all its tokens; a conflicting token rejects the
candidate. The match methods, from strongest to weakest, are:

    exact        identical text                               'Etoile Vragate'
    folded       ignoring accents, case and padding           'ETOILE VRAGATE'
    core         ignoring punctuation and stopwords like FC   'FC Vragate United'
    abbreviated  with abbreviated tokens                      'Vraga. Utd', 'Vra City'
    misspelt     with one or two typos in some tokens         'Vragtae Utd'
    partial      with missing or extra tokens                 'Vragate', 'Acme Vragate Utd'

A false match is worse than no match, so a spelling that matches different clubs equally well is
marked `ambiguous`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    regexp_replace,
    split,
    when,
)

from touchline.functions.parsing import iso_date
from touchline.functions.teams import extract_team_id, is_team_id
from touchline.functions.text import normalize_name, normalize_label
from touchline.operators.joins import lookup_join
from touchline.operators.newest import keep_latest_per_key
from touchline.operators.word_match import ABBREVIATED, BEGINNING, find_word_matches
from touchline.plans.current import get_latest_injuries
from touchline.scratch import materialize
from touchline.sources.tables import read_table

# Legal forms and filler words that sources include inconsistently in club names.
_CLUB_STOPWORDS = "ac afc and cf club fc fk football sc sv the"
# Words that many unrelated clubs have in their names.
_GENERIC_WORDS = (
    "albion athletic atletico city county deportivo district dynamo etoile olympique racing "
    "rangers real rovers sporting town union utd wanderers"
)
# Applied in order to `folded`: dotted initials, possessives, common abbreviations, then `%`
# markers for omitted letters.
_NORMALIZATION_RULES = (
    (r"\b(\p{L})\.(\p{L})\b\.?", "$1$2"),
    (r"['’]s\b|%", " "),
    (r"\bunited\b", "utd"),
    (r"\bsaint\b", "st"),
    (r"(?<=\p{L})\.", "% "),
    (r"(?<=\p{L})['’](?=\p{L})", "%"),
)
# Minimum cost of a fuzzy match. Full-name matches cost less: exact is 0, folded 1 and core 2.
_LOOSE_MATCH_COST = 3
_CONTEXT_KEY = ["season", "comp"]
_MENTION_KEY = ["name", *_CONTEXT_KEY]


def _tokenize_names(names: DataFrame) -> DataFrame:
    """Materialize each distinct `name` with its normalized form (`folded`) and tokens (`words`)."""
    normalized = col("folded")
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    stopwords = [
        "",
        *(word + suffix for word in _CLUB_STOPWORDS.split() for suffix in ("", "%")),
    ]
    tokens = array_except(split(normalized, r"[^\p{L}\p{N}%]+"), lit(stopwords))
    folded_names = (
        names.select("name").distinct().withColumn("folded", normalize_name("name"))
    )
    return materialize(folded_names.withColumn("words", tokens), "name-words")


def _find_candidate_names(mentions: DataFrame, teams: DataFrame) -> DataFrame:
    """Return candidate `known` names for each `name`, with a `cost`, `method` and `weak` flag.

    A match is weak, and needs supporting evidence, if only generic tokens match, or if some tokens
    are unmatched and the rest match only approximately.
    """
    query_names = _tokenize_names(mentions)
    known_names = _tokenize_names(teams).toDF("known", "known_folded", "known_words")
    core_template = "replace(array_join({}, ''), '%', '')"
    same_core = expr(
        f"nullif({core_template.format('words')}, '') = {core_template.format('known_words')}"
    )
    cost_sql = (
        "CASE WHEN name = known THEN 0 WHEN folded = known_folded THEN 1 ELSE 2 END"
    )
    full_matches = query_names.join(known_names, same_core).selectExpr(
        "name",
        "known",
        f"{cost_sql} AS cost",
        f"array('exact', 'folded', 'core')[{cost_sql}] AS method",
        "false AS weak",
    )

    unmatched = query_names.join(known_names, same_core, "left_anti")
    scored = find_word_matches(
        unmatched.select("words").distinct(),
        known_names.select("known_words").distinct(),
    )
    matched_tokens = expr(
        "array_compact(zip_with(words, costs, (word, c) -> nvl2(c, word, NULL)))"
    )
    distinctive_tokens = array_except(matched_tokens, lit(_GENERIC_WORDS.split()))
    is_low_confidence = f"(array_max(costs) > {ABBREVIATED} AND left_over > 0) OR costs = array({BEGINNING})"
    method_sql = f"""CASE
        WHEN exists(costs, one -> one IN ({ABBREVIATED}, {BEGINNING})) THEN 'abbreviated'
        WHEN array_max(costs) > 0 THEN 'misspelt'
        WHEN left_over > 0 THEN 'partial'
        ELSE 'core' END"""
    fuzzy_matches = unmatched.join(
        scored.join(known_names, "known_words"), "words"
    ).select(
        "name",
        "known",
        col("cost") + _LOOSE_MATCH_COST,
        expr(method_sql),
        expr(is_low_confidence)
        | ~exists(distinctive_tokens, lambda token: token.rlike(r"\p{L}")),
    )
    return materialize(full_matches.union(fuzzy_matches), "fitting-names")


def _select_best_team(
    candidates: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Select the best team per key by `votes`, then cost, breaking same-name ties by row count."""
    team_scores = candidates.groupBy(*keys, "team_id").agg(
        expr("struct(max(votes) AS votes, -min(cost) AS fit) AS merit"),
        F.sum("weight").alias("weight"),
        expr(
            "max_by(struct(known, method), struct(-cost, season, weight, known)) AS best"
        ),
    )
    best_per_score = keep_latest_per_key(
        team_scores,
        [*keys, "merit"],
        ["weight", "team_id"],
        count("*").alias("n_candidates"),
        expr(
            "min(lower(trim(best.known))) = max(lower(trim(best.known))) AS namesakes"
        ),
    )
    is_resolvable = f"namesakes OR -merit.fit < {_LOOSE_MATCH_COST}"
    return keep_latest_per_key(best_per_score, keys, ["merit"]).selectExpr(
        *keys,
        f"""struct(
            if({is_resolvable}, team_id, NULL) AS team_id, if({is_resolvable}, best.known, NULL) AS team_name,
            n_candidates, if({is_resolvable}, best.method, 'ambiguous') AS method) AS {output_col}""",
    )


def count_reciprocal_match_votes(match_logs: DataFrame) -> DataFrame:
    """Count, for each opponent `name`, the dates on which a `team_id` logged the same match."""
    matches = match_logs.select(
        iso_date(col("match_date")).alias("day"),
        "team",
        "team_id",
        "opponent",
        *(normalize_label(column).alias(column) for column in _CONTEXT_KEY),
    )
    reciprocal_matches = (
        matches.selectExpr("day", "opponent AS team", "team_id").dropna().distinct()
    )
    return (
        lookup_join(
            matches.drop("team_id").distinct(),
            reciprocal_matches,
            ["day", "team"],
            "inner",
        )
        .groupBy(col("opponent").alias("name"), *_CONTEXT_KEY, "team_id")
        .agg(count("*").alias("votes"))
    )


def get_known_teams(match_logs: DataFrame, team_manifest: DataFrame) -> DataFrame:
    """Return each team id's known names by season and competition, with a row-count `weight`.

    The manifest is edited by hand, so rows whose URL contains a different team id get zero weight.
    """
    match_log_teams = match_logs.select(
        col("team").alias("name"),
        "team_id",
        "season",
        normalize_label("comp").alias("comp"),
        lit(1).alias("weight"),
    )
    manifest_teams = team_manifest.select(
        col("team_name").alias("name"),
        "team_id",
        when(extract_team_id("url") != col("team_id"), 0).otherwise(1).alias("weight"),
    )
    return (
        match_log_teams.unionByName(manifest_teams, allowMissingColumns=True)
        .where(col("name").isNotNull() & is_team_id(col("team_id")))
        .groupBy("name", "team_id", *_CONTEXT_KEY)
        .agg(F.sum("weight").alias("weight"))
    )


def count_club_mentions(reports: DataFrame, match_logs: DataFrame) -> DataFrame:
    """Count injury and opponent mentions of each club `name`, by season and competition."""
    clubs = reports.selectExpr(
        "club AS name", "season", "league AS comp", "true AS injury"
    )
    opponents = match_logs.selectExpr(
        "opponent AS name", *_CONTEXT_KEY, "false AS injury"
    )
    return (
        clubs.unionByName(opponents)
        .where("name IS NOT NULL")
        .groupBy(
            "name", *(normalize_label(column).alias(column) for column in _CONTEXT_KEY)
        )
        .agg(
            expr("count_if(injury) AS n_injury_reports"),
            expr("count_if(NOT injury) AS n_opponent_rows"),
        )
    )


def resolve_mentions(
    mentions: DataFrame, teams: DataFrame, votes: DataFrame | None = None
) -> DataFrame:
    """Add `team_id`, `team_name`, `n_candidates` and `method` to rows of `name`, `season`, `comp`.

    Candidates from `get_known_teams` that played in the same competition and season take priority,
    ranked by votes from `count_reciprocal_match_votes`. This disambiguates clubs with the same name,
    and a club's old and new ids. Weak matches are accepted only within that competition and season.
    """
    mentions = materialize(mentions, "mentions")
    teams = materialize(teams, "known-teams")
    name_matches = _find_candidate_names(mentions, teams)
    candidates = name_matches.join(teams.withColumnRenamed("name", "known"), "known")
    context_candidates = lookup_join(
        candidates, mentions.select(_MENTION_KEY).distinct(), _MENTION_KEY, "left_semi"
    )
    if votes is None:
        context_candidates = context_candidates.withColumn("votes", lit(0))
    else:
        context_candidates = lookup_join(
            context_candidates, votes, [*_MENTION_KEY, "team_id"]
        ).fillna(0, ["votes"])
    fallback_candidates = candidates.where("NOT weak").withColumn("votes", lit(0))

    resolved = lookup_join(
        mentions,
        _select_best_team(context_candidates, _MENTION_KEY, "there"),
        _MENTION_KEY,
    )
    resolved = lookup_join(
        resolved, _select_best_team(fallback_candidates, ["name"], "anywhere"), ["name"]
    )
    best_matches = resolved.withColumn("team", coalesce("there", "anywhere"))
    return best_matches.select(*mentions.columns, "team.*").fillna(
        "unresolved", ["method"]
    )


def build_spelling_lookup(resolved: DataFrame) -> DataFrame:
    """Map each `spelling` to its most frequently resolved id, with that id's `share` of mentions."""
    mention_counts = resolved.groupBy(col("name").alias("spelling"), "team_id").agg(
        expr("min(method) AS method"),
        expr("sum(n_injury_reports + n_opponent_rows) AS uses"),
        expr("sum(n_injury_reports) AS injury_uses"),
        expr("max_by(team_name, struct(season, team_name)) AS team_name"),
        expr("max(n_candidates) AS n_candidates"),
    )
    totals = (
        expr("sum(uses) AS all_uses"),
        expr("sum(injury_uses) AS n_injury_reports"),
    )
    return keep_latest_per_key(
        mention_counts, ["spelling"], ["uses", "team_id"], *totals
    ).selectExpr(
        "spelling",
        "team_id",
        "team_name",
        "method",
        "n_injury_reports",
        "all_uses - n_injury_reports AS n_opponent_rows",
        "nvl2(team_id, uses / all_uses, NULL) AS share",
        "(uses < all_uses OR n_candidates > 1) IS TRUE AS ambiguous",
    )


def link_injuries_to_teams(reports: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve the club in each injury's latest report to its team id for that league and season."""
    join_keys = ["name", *_CONTEXT_KEY]
    injuries = get_latest_injuries(reports, "season", "league").select(
        "report_id",
        col("club").alias("name"),
        normalize_label("season").alias("season"),
        normalize_label("league").alias("comp"),
    )
    # Fill null join keys with empty strings so each injury joins back to its resolved mention.
    injuries = materialize(injuries.fillna(""), "injury-clubs")
    resolved = resolve_mentions(injuries.select(join_keys).distinct(), teams)
    return lookup_join(injuries, resolved, join_keys).selectExpr(
        "report_id", "name AS club", "team_id", "team_name", "method", "n_candidates"
    )


def injury_team_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each injury to a known team id, even when the feed spells the club differently."""
    match_logs = read_table(spark, data_dir, "match_logs")
    teams = get_known_teams(match_logs, read_table(spark, data_dir, "team_manifest"))
    return link_injuries_to_teams(read_table(spark, data_dir, "injuries"), teams)


def club_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every club spelling in the injury reports and opponent columns to a known team id."""
    match_logs = read_table(spark, data_dir, "match_logs")
    mentions = count_club_mentions(read_table(spark, data_dir, "injuries"), match_logs)
    teams = get_known_teams(match_logs, read_table(spark, data_dir, "team_manifest"))
    return build_spelling_lookup(
        resolve_mentions(mentions, teams, count_reciprocal_match_votes(match_logs))
    )
