"""License detection: find license names and license notices in documents."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    when,
)

from touchline.errors import InputError
from touchline.functions.binding import let
from touchline.llm.containment_join import containment_join
from touchline.llm.corpus import (
    create_literal_df,
    lower_ascii,
    materialize_keys,
    read_corpus,
)
from touchline.scratch import materialize

# License names, matched as consecutive words, and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Short and full names of the Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
NOTICE_COLUMNS = "label string, notice string"
# Each license's label with its standard notice or best-known sentence.
NOTICES = (
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsl", "Distributed under the Boost Software License, Version 1.0"),
    *(
        (f"cc-{short.lower()}", notice)
        for short, full in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {short} 4.0",
            f"licensed under a Creative Commons {full} 4.0 International License",
        )
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("epl", "Licensed under the Eclipse Public License, Version 2.0"),
    ("epl", "made available under the terms of the Eclipse Public License 2.0"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BIGRAM = "get(words, place - 1) || ' ' || word"
# A block ends at an empty line or at a line that ends a sentence, so wrapped notices stay whole.
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"

# Related licenses share most of their wording. Within a block, drop a match if another one covers
# all of its bigrams and has either more shared bigrams or a higher containment.
_BEST_MATCHES = """filter(matches, one -> NOT exists(matches, other ->
    size(array_except(one.shared, other.shared)) = 0
    AND (size(other.shared) > size(one.shared) OR other.containment > one.containment)
))"""


class LicenseScan:
    """A single-pass license scan of `docs` (`doc_id`, `text`) that exposes matches and a summary.

    `notices` is a table of `label` and `notice`, of any size, and defaults to `NOTICES`. A text
    block matches a notice if it contains at least the fraction `threshold` of the notice's distinct
    word bigrams, after ASCII lowercasing. Only built-in Spark functions are used.

    Null and empty texts have no words and no labels, and texts are never truncated. Each row is
    reported separately, even if its id is null or duplicated. Notices that match a block equally
    well are all reported; a notice with a null label or fewer than two words never matches. Empty
    input gives no rows, and extra columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        notices: DataFrame | None = None,
        names: Mapping[str, str] = NAMES,
        threshold: float = 0.8,
    ):
        if not names:
            raise InputError("a license scan needs at least one name")
        if notices is None:
            notices = create_literal_df(docs.sparkSession, NOTICES, NOTICE_COLUMNS)
        self.threshold = threshold
        templates = notices.where("label IS NOT NULL").select(
            struct("label", sha2("notice", 256).alias("digest")).alias("template"),
            _tokenize_column(lower_ascii(col("notice"))).alias("words"),
        )
        templates = _explode_bigrams(templates).selectExpr(
            "template", "pair_hash", f"{_BIGRAM} AS token"
        )
        self.templates = materialize(templates.dropna(), "notice-tokens")
        vocabulary = materialize_keys(
            self.templates.drop("template").distinct(), "notice-vocabulary"
        )

        lowered = docs.select("doc_id", lower_ascii(col("text")).alias("text"))
        tokenized = lowered.withColumn(
            "blocks", transform(split("text", _BLOCK_END), _tokenize_column)
        )
        annotated = tokenized.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            expr(
                "aggregate(blocks, 0L, (total, words) -> total + size(words)) AS n_words"
            ),
            _find_mentions(col("text"), flatten("blocks"), names).alias("mentions"),
            "blocks",
        )
        bigrams = _explode_bigrams(
            annotated.selectExpr("*", "posexplode(blocks) AS (block_pos, words)")
        )
        # Join on the bigram hash, and build and compare the strings only for hash matches. With an
        # equality predicate, the string would become a join key and be computed for every word.
        same_words = expr(f"startswith(token || ' ', {_BIGRAM} || ' ')")
        join_condition = (bigrams["pair_hash"] == vocabulary["pair_hash"]) & same_words
        # Always keep the row for a document's first word; it serves as the document-level record.
        scanned = (
            bigrams.join(vocabulary, join_condition, "left")
            .withColumn("is_first", expr("block_pos = 0 AND coalesce(place, 0) = 0"))
            .where("is_first OR token IS NOT NULL")
            .withColumn("mentions", expr("if(is_first, mentions, NULL)"))
            .select("row", "doc_id", "n_words", "mentions", "block_pos", "token")
        )
        self.scanned = materialize(scanned, "license-scan")

    def matches(self) -> DataFrame:
        """Return all notice matches: `doc_id`, `block_pos`, `label`, `containment`, `shared`."""
        return self._pairs().drop("row")

    def summary(self) -> DataFrame:
        """Return `n_words`, `mentions` (word, label), all `labels` and a `score` per input row.

        The score is 1 if a license is named, else the highest containment of any match, else 0.
        """
        notice_matches = (
            self._pairs()
            .groupBy("row", "block_pos")
            .agg(
                collect_list(struct("label", "containment", "shared")).alias("matches")
            )
            .select("row", inline(expr(_BEST_MATCHES)))
            .groupBy("row")
            .agg(
                collect_set("label").alias("noticed"),
                F.max("containment").alias("score"),
            )
        )
        return (
            self.scanned.where("token IS NULL")
            .join(notice_matches, "row", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "mentions",
                "array_sort(array_union(mentions.label, coalesce(noticed, array()))) AS labels",
                "if(size(mentions) > 0, 1D, coalesce(score, 0D)) AS score",
            )
        )

    def _pairs(self) -> DataFrame:
        block_tokens = self.scanned.where("token IS NOT NULL").select(
            struct("row", "doc_id", "block_pos").alias("block"), "token"
        )
        pairs = containment_join(
            block_tokens, self.templates.drop("pair_hash"), self.threshold
        )
        return pairs.select("block.*", "template.label", "containment", "shared")


def _tokenize_column(lowered: Column) -> Column:
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode `words` into each `word`, its position (`place`) and its hash with the prior word."""
    words = df.selectExpr("*", "posexplode_outer(words) AS (place, word)")
    return words.withColumn("pair_hash", expr("xxhash64(get(words, place - 1), word)"))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _find_mentions(text: Column, words: Column, names: Mapping[str, str]) -> Column:
    """Return every occurrence of a license name as `word` (0-based position) and `label`."""

    def find_phrase(phrase: list[str], label: str) -> Column:
        def scan_tokens(tokens: Column) -> Column:
            def match_at(word: Column, pos: Column) -> Column:
                is_match = (word == phrase[0]) & (
                    F.slice(tokens, pos + 1, len(phrase)) == lit(phrase)
                )
                mention = struct(
                    pos.cast("long").alias("word"), lit(label).alias("label")
                )
                return when(is_match, mention)

            return array_compact(transform(tokens, match_at))

        is_candidate = text.contains(max(phrase, key=len))
        return when(is_candidate, let(words, scan_tokens)).otherwise(array())

    return concat(
        *(find_phrase(_tokenize(name), label) for name, label in names.items())
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last mentions."""
    return (
        LicenseScan(read_corpus(spark, data_dir, "documents"))
        .summary()
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(mentions)) AS n_base",
            "array_min(mentions.word) AS first_word",
            "array_max(mentions.word) AS last_word",
            "array_join(array_sort(array_distinct(mentions.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )
