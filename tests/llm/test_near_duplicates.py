import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    tokenize_on_whitespace,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from touchline.llm import near_duplicates
from touchline.llm.near_duplicates import (
    choose_lsh_params,
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_groups,
)
from touchline.llm.shingles import OnePermutationHash, shingle_sets


def brute_force_deduplicate(docs, threshold):
    doc_shingles = []
    for _, text in docs:
        words = tokenize_on_whitespace(text)
        doc_shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    postings = defaultdict(list)
    groups = [{row} for row in range(len(docs))]
    for row, shingles in enumerate(doc_shingles):
        for other, overlap in Counter(
            n for shingle in shingles for n in postings[shingle]
        ).items():
            if overlap >= Fraction(str(threshold)) * (
                len(shingles) + len(doc_shingles[other]) - overlap
            ):
                merged = groups[row] | groups[other]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            postings[shingle].append(row)
    for (doc_id, _), shingles, group in zip(docs, doc_shingles, groups):
        min_doc_id = min({docs[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_clusters_near_threshold_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for size, length in ((150, 200), (40, 90), (12, 400), (3, 60)):
        cluster = [generate_words(rng, length)]
        while len(cluster) < size:
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(length // 35)
                )
            )
        texts += cluster
    chain = generate_words(rng, 500)
    texts += [chain[start : start + 200] for start in range(0, 300, 12)]
    docs = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    result_df = near_duplicate_groups(table(spark, DOCS_SCHEMA, docs), 0.85).drop(
        "text_hash"
    )
    assert_rows_equal(result_df, brute_force_deduplicate(docs, 0.85))


def test_deduplicates_edge_case_rows(spark):
    rng = random.Random(6)
    long_words = generate_words(rng, 100_000)
    boundary_words = generate_words(rng, 24)
    docs = [
        (1, None),
        (2, None),
        (3, " \t\n"),
        (4, "Short  ONE"),
        (5, "short\none"),
        (6, "short one more"),
        (7, "Émile"),
        (7, "Émile"),
        (8, "émile"),
        (None, "émile"),
        (None, "no id at all"),
        (10, " ".join(long_words)),
        (9, " ".join(apply_random_edits(rng, long_words, 100))),
        (11, " ".join(long_words[:50_000] + generate_words(rng, 50_000))),
        (12, " ".join(boundary_words)),
        (13, " ".join(boundary_words[:20])),
        (13, "the same id with another text"),
    ]
    corpus_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "node row kept count text_hash"
    )
    expected = list(brute_force_deduplicate(docs, 0.8))
    assert (13, 16, 12, False) in expected
    assert_rows_equal(near_duplicate_groups(corpus_df).drop("text_hash"), expected)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {doc for doc, row in zip(docs, expected) if row[-1]},
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, DOCS_SCHEMA, [])).isEmpty()


@pytest.fixture
def comparisons(monkeypatch):
    """Record how many candidate pairs are verified against their full shingle sets per call."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    return pair_counts


def test_skewed_groups_need_few_comparisons_per_document(spark, comparisons):
    rng = random.Random(7)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 120)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 2) for _ in range(500)
    ]
    texts += [passage + generate_words(rng, 30) for _ in range(500)]
    groups_df = near_duplicate_groups(
        table(spark, DOCS_SCHEMA, enumerate(map(" ".join, texts))), 0.85
    )
    assert groups_df.where("kept").count() == 501
    assert sum(comparisons) < 5 * len(texts)


def test_finds_all_sparse_matches_in_large_group_just_below_threshold(
    spark, comparisons, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_QUOTA", 2)
    rng = random.Random(15)
    original = generate_words(rng, 250)
    docs = [
        (doc_id, " ".join(apply_random_edits(rng, original, 3)))
        for doc_id in range(400)
    ]
    expected = list(brute_force_deduplicate(docs, 0.85))
    assert 0 < sum(not is_kept for *_, is_kept in expected) < 300
    assert_rows_equal(
        near_duplicate_groups(table(spark, DOCS_SCHEMA, docs), 0.85).drop("text_hash"),
        expected,
    )
    assert len(comparisons) > 2 and sum(comparisons) < 10 * len(docs)


@pytest.mark.parametrize("n_shingles", [20, 200, 2000])
def test_densified_signatures_give_unbiased_jaccard_estimate(n_shingles):
    rng = random.Random(8)
    hasher = OnePermutationHash(*choose_lsh_params(0.85, 1e-6))
    match_rates = []
    for _ in range(300):
        words = generate_words(rng, n_shingles + 4)
        prefix = words[: n_shingles * 85 // 100 + 4]
        left, right = shingle_sets(
            [" ".join(words).encode(), " ".join(prefix).encode()], 5
        )
        assert (hasher.buckets(left) == hasher.buckets(right)).any()
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.85, abs=0.01)


def test_report_matches_brute_force_on_stored_tables(spark, medium):
    expected = brute_force_deduplicate(
        read_stored_rows(medium, "documents", "doc_id", "text"), 0.85
    )
    assert_rows_equal(near_duplicate_components(spark, medium.folder), expected)
