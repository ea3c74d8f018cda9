"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
import re
import time
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan
from touchline.llm.periodic_runs import find_runs, summarize_runs, find_word_runs


def brute_force_runs(words, min_length=12):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def summary(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    digests = (
        sha256(value.encode()).hexdigest()
        for value in (serialized_runs, collapsed_text)
    )
    return doc_id, len(runs), *longest_stats, *digests


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


@settings(deadline=None, database=None, max_examples=500)
@given(
    pieces=st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 6))
    ),
    min_length=st.sampled_from([2, 5, 12]),
)
def test_automaton_matches_brute_force(pieces, min_length):
    words = list("".join(piece * repeats for piece, repeats in pieces))
    assert find_word_runs(words, min_length) == brute_force_runs(words, min_length)


def test_highly_repetitive_texts_match_brute_force():
    rng = random.Random(1)
    for words in [fibonacci_word(900), *(rng.choices("ab", k=300) for _ in range(50))]:
        assert find_word_runs(words, 2) == brute_force_runs(words, 2)


@pytest.mark.parametrize(
    "words",
    [
        ["a"] * 100_000,
        fibonacci_word(100_000),
        list("b".join("a" * n for n in range(450))),
    ],
    ids=["one word", "fibonacci", "staircase"],
)
def test_deep_suffix_trees_do_not_take_quadratic_time(words):
    start_time = time.process_time()
    assert find_word_runs(words, 12)
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "vocabulary, bytes_per_word", [(1, 400), (2, 400), (10_000, 200)]
)
def test_peak_memory_per_word_is_bounded(vocabulary, bytes_per_word):
    words = generate_words(random.Random(3), 20_000, vocabulary)
    tracemalloc.start()
    try:
        find_word_runs(words, 12)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_word * len(words)


def test_handles_edge_cases_ties_nested_runs_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        " \t\n",
        "x " * 11,
        "x " * 12,
        "x X " * 6 + "x x",
        "a " * 12 + "b c " * 6,
        "start\t" + ("la " * 13 + "stop\r\n") * 3 + "end",
        " ".join(fibonacci_word(200)),
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    runs_df = find_runs(table(spark, DOCS_SCHEMA, rows))
    assert_rows_equal(summarize_runs(runs_df), [summary(*row) for row in rows])
    assert summary(6, texts[6])[1:6] == (2, 0, 12, 1, 12_000)


def test_very_long_text_is_searched_in_full(spark):
    passage = generate_words(random.Random(2), 70_000)
    text = " ".join(["first", *passage, *passage, *passage[:9], "last"])
    (row,) = find_runs(table(spark, DOCS_SCHEMA, [(1, text)])).collect()
    assert row.runs == [(1, 140_009, 70_000)]
    assert row.collapsed_text == " ".join(["first", *passage, "last"])


def test_handles_empty_input_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, [(1, "so it goes " * 4)]), "runs collapsed_text start"
    )
    runs_df = find_runs(docs_df)
    assert_rows_equal(
        runs_df.select("collapsed_text", "start"), [("so it goes", "clash")]
    )
    assert_rows_equal(summarize_runs(runs_df), [summary(1, "so it goes " * 4)])
    assert summarize_runs(find_runs(table(spark, DOCS_SCHEMA, []))).count() == 0


def test_stored_documents_are_searched_once_without_shuffle(spark, small):
    result_df = summarize_runs(
        find_runs(spark.read.parquet(f"{small.folder}/documents.parquet"))
    )
    docs = read_stored_rows(small, "documents", "doc_id", "text")
    assert_rows_equal(result_df, [summary(*row) for row in docs])
    plan = get_executed_plan(result_df.where("n_runs > 0"))
    assert "Exchange" not in plan and plan.count("search_runs(") == 1
