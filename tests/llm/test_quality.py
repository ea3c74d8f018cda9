"""Test quality metrics and scores against plain Python, and filtering against held-out labels."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows
from touchline.errors import InputError
from touchline.llm.corpus import read_corpus
from touchline.llm.fill_in_middle import FillInMiddle
from touchline.llm.ngrams import hashed_ngrams, repeated_word_counts
from touchline.llm.periodic_runs import find_runs
from touchline.llm.quality import (
    QualityRules,
    document_quality,
    fit_likelihood_ratio,
    evaluate_quality,
    label_trusted_texts,
)

FLAGGED_DOCS_SCHEMA = "doc_id bigint, text string, trusted boolean"


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_repeated_ngram_words(words, ngram_size=8):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeated_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len(
        {start + offset for start in repeated_starts for offset in range(ngram_size)}
    )


def hash_ngrams_to_buckets(text):
    token_pattern = rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0D]+"
    tokens = re.findall(token_pattern, (text or "").encode())
    marked_tokens = [
        b" " if token == previous else token
        for previous, token in zip([None, *tokens], tokens)
    ]
    hashes = list(map(xxh3_64_intdigest, marked_tokens))
    unigrams = [value * 0x9E3779B97F4A7C15 % 2**64 for value in hashes]
    bigrams = [
        (left + right) * 0x9E3779B97F4A7C15 % 2**64
        for left, right in zip(unigrams, hashes[1:])
    ]
    return [value >> 46 for value in unigrams + bigrams]


def compute_expected_quality(rows):
    raw_counts = Counter(
        bucket for _, text, _ in rows for bucket in hash_ngrams_to_buckets(text)
    )
    target_counts = Counter(
        bucket
        for _, text, trusted in rows
        if trusted
        for bucket in hash_ngrams_to_buckets(text)
    )
    n_raw = raw_counts.total()
    n_target = target_counts.total()
    for doc_id, text, _ in rows:
        words, buckets = tokenize(text), hash_ngrams_to_buckets(text)
        ratios = [
            (target_counts[b] / n_target + 20 / n_raw) / ((raw_counts[b] + 20) / n_raw)
            for b in buckets
        ]
        score = sum(map(math.log, ratios)) / max(1, len(buckets))
        lines = [line for line in (text or "").split("\n") if tokenize(line)]
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        failed = len(words) < 20 or 100 * count_repeated_ngram_words(words) > 30 * len(
            words
        )
        yield doc_id, *metrics, count_repeated_ngram_words(
            words
        ), score, failed, not failed and score >= -0.5


def run_quality_filter(docs_df, **rules):
    scored_df = evaluate_quality(
        docs_df, fit_likelihood_ratio(docs_df), QualityRules(**rules)
    )
    return scored_df.drop("text", "trusted")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("aaaAb"), max_size=40), max_size=4),
    st.integers(1, 9),
)
def test_repeated_word_counts_are_exact_and_respect_document_boundaries(
    texts, ngram_size
):
    actual = repeated_word_counts(
        [" ".join(words).encode() for words in texts], ngram_size
    )
    assert actual.tolist() == [
        count_repeated_ngram_words(words, ngram_size) for words in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aaé. \n", max_size=12), max_size=4))
def test_ngrams_and_repeat_markers_respect_document_boundaries(texts):
    ngrams = hashed_ngrams([text.encode() for text in texts], 2, 2**18)
    actual = [
        pair
        for doc_indices, buckets in ngrams
        for pair in zip(doc_indices.tolist(), buckets.tolist())
    ]
    assert sorted(actual) == sorted(
        (n, b) for n, text in enumerate(texts) for b in hash_ngrams_to_buckets(text)
    )


def test_rejects_heavy_word_repetition_but_allows_single_repeat(spark):
    rng = random.Random(5)
    clean_texts = [generate_words(rng, 60, 300) for _ in range(200)]
    # Synthetic texts, deliberately corrupted by repeating every word.
    repetitive_texts = [
        [word for word in generate_words(rng, 20, 300) for _ in range(5)]
        for _ in range(5)
    ]
    texts = [*clean_texts, clean_texts[0][:1] + clean_texts[0], *repetitive_texts]
    docs_df = table(
        spark,
        FLAGGED_DOCS_SCHEMA,
        [(n, " ".join(words), n < 100) for n, words in enumerate(texts)],
    )
    rejected_df = (
        run_quality_filter(docs_df).where("NOT kept").select("doc_id", "base_failed")
    )
    assert_rows_equal(rejected_df, [(n, False) for n in range(201, 206)])


def test_quality_matches_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(3)
    clean_texts = [" ".join(generate_words(rng, 60, 300)) for _ in range(60)]
    # Synthetic texts, deliberately corrupted by appending symbols to every word.
    noisy_texts = [
        " ".join(word + "$$$" for word in generate_words(rng, 60, 300))
        for _ in range(10)
    ]
    edge_cases = [
        None,
        "",
        "\n \n \n",
        "a\nb\na\n\n\na\na ",
        "é𝄞 <b>|\x00 #",
        clean_texts[0] * 2,
        clean_texts[0],
    ]
    texts = [
        *clean_texts,
        *noisy_texts,
        *edge_cases,
        " ".join(generate_words(rng, 150_000, 300)),
    ]
    rows = [(n, text, n < 30 or None) for n, text in enumerate(texts)]
    rows += [(None, clean_texts[1], False)] * 2
    docs_df = table(spark, FLAGGED_DOCS_SCHEMA, rows)
    result_df = run_quality_filter(docs_df)
    assert_rows_equal(result_df, compute_expected_quality(rows))
    assert collect_sorted_rows(
        run_quality_filter(docs_df.repartition(7))
    ) == collect_sorted_rows(result_df)
    assert [row[-1] for row in compute_expected_quality(rows)][:70] == [True] * 60 + [
        False
    ] * 10


def test_thresholds_are_inclusive(spark):
    repeated_words = [f"r{n}" for n in range(9)] * 2
    texts = [
        repeated_words + [f"w{n}" for n in range(n_unique)] for n_unique in (42, 41)
    ]
    texts += [[f"w{n}" for n in range(length)] for length in (20, 19)]
    docs_df = table(
        spark,
        FLAGGED_DOCS_SCHEMA,
        [(n, " ".join(words), False) for n, words in enumerate(texts)],
    )
    result_df = run_quality_filter(docs_df, least_score=0.0).select(
        "doc_id", "score", "kept"
    )
    assert_rows_equal(
        result_df, [(0, 0.0, True), (1, 0.0, False), (2, 0.0, True), (3, 0.0, False)]
    )


def test_only_positive_labels_without_conflicts_are_trusted(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(n, str(n)) for n in (None, 1, 2, 3, 4, 5, 6)])
    rows = [
        (None, 1, 0),
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, None, 0),
        (4, 1, None),
        (5, 1, 0),
    ]
    labels_df = table(
        spark, "doc_id bigint, quality int, toxic int", [*rows, (5, 0, 0)]
    )
    flagged_df = label_trusted_texts(
        add_conflicting_columns(docs_df, "trusted quality"),
        add_conflicting_columns(labels_df, "text"),
    )
    assert flagged_df.count() == 7
    assert_rows_equal(flagged_df.where("trusted").select("text"), [("1",), ("4",)])


def test_handles_empty_input_conflicting_columns_and_invalid_parameters(spark):
    empty_df = table(spark, FLAGGED_DOCS_SCHEMA, [])
    assert run_quality_filter(empty_df).count() == 0
    docs_df = add_conflicting_columns(
        table(spark, FLAGGED_DOCS_SCHEMA, [(1, "a b", True)]),
        "score kept n_words bucket raw",
    )
    result_df = run_quality_filter(docs_df).select("n_words", "score", "kept", "bucket")
    assert_rows_equal(result_df, [(2, 0.0, False, "clash")])
    with pytest.raises(InputError):
        fit_likelihood_ratio(empty_df, n_buckets=2**30)


def test_predictions_match_held_out_labels(spark, medium):
    docs_df, labels_df = (
        read_corpus(spark, medium.folder, name) for name in ("documents", "labels")
    )
    model = fit_likelihood_ratio(
        label_trusted_texts(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = evaluate_quality(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = held_out_df.where("NOT base_failed").selectExpr(
        "quality", "double(kept) AS kept"
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03


def test_stored_documents_are_scored_once_without_shuffle(spark, small):
    labels = read_stored_rows(small, "labels", "doc_id", "quality", "toxic")
    trusted_ids = {
        doc_id for doc_id, quality, toxic in labels if quality == 1 and toxic != 1
    }
    docs = read_stored_rows(small, "documents", "doc_id", "text")
    result_df = document_quality(spark, small.folder)
    assert_rows_equal(
        result_df,
        compute_expected_quality(
            [(doc_id, text, doc_id in trusted_ids) for doc_id, text in docs]
        ),
    )
    plan = get_executed_plan(result_df.where("kept"))
    assert "Exchange" not in plan and plan.count("score_texts(") == 1


def test_quality_filter_composes_with_run_collapsing_and_fill_in_middle(spark):
    words = [f"w{n}" for n in range(60)]
    docs_df = table(
        spark,
        FLAGGED_DOCS_SCHEMA,
        [(1, " ".join(words + ["la"] * 12), True), (2, "short", False)],
    )
    filtered_df = evaluate_quality(docs_df, fit_likelihood_ratio(docs_df)).where("kept")
    samples_df = FillInMiddle().transform(
        find_runs(filtered_df).selectExpr("doc_id", "collapsed_text text")
    )
    restored_text = FillInMiddle().restore(samples_df.fim_text, samples_df.form)
    assert_rows_equal(
        samples_df.select("doc_id", restored_text), [(1, " ".join([*words, "la"]))]
    )
