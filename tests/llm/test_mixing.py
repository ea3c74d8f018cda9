import random
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.support import (
    tokenize_on_whitespace,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows
from touchline.llm.mixing import Mixture, named_weights, source_mix, standard_mixture

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(docs):
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(tokenize_on_whitespace(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped_targets = {}
    while True:
        rate = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * rate > 3 * sizes[name]
        }
        if not newly_capped:
            return sizes, capped_targets | {
                name: weight * rate for name, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_near_targets(rows, docs):
    sizes, expected_targets = compute_expected_targets(docs)
    assert len(rows) == len(docs)
    for source, target in expected_targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rng = random.Random(9)
    sources = ["hot"] * 12 + ["Zed", "é", "𝄞", "\uffff", None]
    docs = [(n, rng.choice(sources), "w " * rng.randrange(60)) for n in range(3000)]
    docs += [
        (None, "a", "tiny one"),
        (1, "mute", None),
        (2, "mute", ""),
        (3, "b", "w\n" * 50_000),
    ]
    docs += [(-1, "hot", "twice")] * 2
    corpus = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "size draw row share copies target"
    )
    mixture = standard_mixture(corpus)
    report = mixture.report().selectExpr("*", "size * copies AS taken").collect()
    assert_near_targets(report, docs)
    sampled_docs = mixture.documents()
    assert sampled_docs.columns == corpus.columns
    assert_rows_equal(
        sampled_docs.select("doc_id"),
        [(row.doc_id,) for row in report for _ in range(row.copies)],
    )
    assert "Sort" not in get_executed_plan(sampled_docs)
    assert collect_sorted_rows(
        standard_mixture(corpus.repartition(7)).report()
    ) == collect_sorted_rows(mixture.report())


def test_smaller_budget_yields_subset_of_larger_sample(spark):
    docs = table(spark, DOCS_SCHEMA, [(n, "abc"[n % 3], "one two") for n in range(600)])
    mixture = Mixture(docs, named_weights({"a": 3, "b": 1}), shares=(0.2, 0.6, 9))
    small, large, largest = (
        Counter(collect_sorted_rows(mixture.documents(share)))
        for share in (0.2, 0.6, 9)
    )
    assert small < large < largest
    assert Counter(source for _, source, _ in large.elements()) == {"a": 270, "b": 90}
    assert largest.total() == 1200


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_corpus_without_words_yields_empty_mixture(spark, docs):
    mixture = standard_mixture(table(spark, DOCS_SCHEMA, docs))
    assert collect_sorted_rows(mixture.report().select("target", "copies")) == [
        (0, 0)
    ] * len(docs)
    assert mixture.documents().isEmpty()


def test_report_matches_targets_on_stored_tables(spark, medium):
    docs = read_stored_rows(medium, "documents", "doc_id", "source", "text")
    assert_near_targets(source_mix(spark, medium.folder).collect(), docs)
