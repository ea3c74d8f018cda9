import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    tokenize_alphanumeric,
    generate_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows
from touchline.errors import InputError
from touchline.llm.decontamination import (
    benchmark_contamination,
    compute_contamination,
    drop_contaminated,
)
from touchline.llm.positional_index import PositionalIndex
from touchline.llm.postings import Segment, build_segment, build_query_block

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_decontaminate(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(matched_positions), len(matched_item_ids), sorted(
            map(str, matched_item_ids)
        ), bool(matched_positions)


def test_edge_cases_match_brute_force_across_segments(spark, tmp_path):
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 30))
    items = [(2, passage), (10, passage), (10, "Tiny, item"), (None, "nameless")]
    items += [(4, None), (5, "?")]
    docs = [
        (1, None),
        (2, ""),
        (3, f"before {passage.upper().replace(' ', '_')} after"),
        (3, f"before {passage.upper().replace(' ', '_')} after"),
        (3, "the same id, but clean"),
        (None, "TINY\n\nitem tiny ÍTEM nameless"),
        (5, " ".join(passage.split()[:9])),
        (6, " ".join(passage.split()[9:18])),
        (7, " ".join([*generate_words(rng, 200_000), *passage.split()[-10:]])),
    ]
    corpus = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "n_words text_hash item_id start spans"
    )
    benchmark = add_conflicting_columns(table(spark, ITEMS_SCHEMA, items), "doc_id end")
    index = PositionalIndex.build(
        corpus.coalesce(1), str(tmp_path / "index"), segment_bytes=400
    )
    expected = list(brute_force_decontaminate(docs, items))
    assert_rows_equal(compute_contamination(index, benchmark), expected)
    decontaminated = drop_contaminated(corpus, benchmark)
    assert decontaminated.columns == corpus.columns
    assert_rows_equal(
        decontaminated.select("doc_id", "text"),
        [d for d, row in zip(docs, expected) if not row[-1]],
    )


def test_empty_tables(spark, tmp_path):
    docs = table(spark, DOCS_SCHEMA, [(1, "a b")])
    items = table(spark, ITEMS_SCHEMA, [(1, "a")])
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    assert_rows_equal(
        compute_contamination(index, items.limit(0)), [(1, 2, 0, 0, [], False)]
    )
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_persisted_index_supports_batched_and_proximity_search_without_shuffle(
    spark, tmp_path
):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(1, "the quick brown fox"), (2, "fox quick"), (3, "quick fox")],
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    items = table(
        spark, "item_id string, text string", [("a", "Quick fox"), ("b", "brown")]
    )
    exact_matches = index.search(items, block_bytes=1).drop("text_hash")
    assert collect_sorted_rows(exact_matches) == [(1, "b", 2, 3), (3, "a", 0, 2)]
    assert "Exchange" not in get_executed_plan(exact_matches)
    proximity_matches = index.search(items.where("item_id = 'a'"), slop=1).drop(
        "text_hash"
    )
    assert collect_sorted_rows(proximity_matches) == [(1, "a", 1, 4), (3, "a", 0, 2)]
    with pytest.raises(InputError):
        index.search(items, slop=-1)


def test_search_scans_index_once_without_collecting_items_to_driver(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    items = [(n, " ".join(generate_words(rng, 5 + n))) for n in range(20)]
    docs = [(n, f"{text} and {items[n - 1][1]}") for n, text in items] + [(20, "clean")]
    corpus = table(spark, DOCS_SCHEMA, docs)
    benchmark = table(spark, ITEMS_SCHEMA, items * 2)
    index = PositionalIndex.build(corpus, str(tmp_path / "index"), segment_bytes=1000)
    with monkeypatch.context() as patch:
        for method_name in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark),
                method_name,
                lambda *_: pytest.fail("the items were fetched"),
            )
        matches = index.search(benchmark, window=10, block_bytes=200)
    assert get_executed_plan(matches).count("MapInArrow") == 1
    expected = [(n, item, 5 + item) for n in range(20) for item in (n, (n - 1) % 20)]
    assert_rows_equal(matches.selectExpr("doc_id", "item_id", "end - start"), expected)


def contains_subsequence(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


@settings(deadline=None, database=None, max_examples=400)
@given(
    docs=st.lists(st.text("abc", max_size=12), min_size=1, max_size=4),
    phrase=st.text("abcd", min_size=1, max_size=4),
    slop=st.integers(0, 3),
)
def test_segment_search_covers_exactly_the_minimal_spans_within_slop(
    docs, phrase, slop
):
    texts = [" ".join(doc).encode() for doc in docs]
    doc_ids = list(range(len(docs)))
    row = build_segment(
        pa.record_batch({"doc_id": doc_ids, "text_hash": doc_ids, "text": texts})
    )
    matches = Segment(row).search(
        build_query_block(pa.array([0]), [" ".join(phrase).encode()], None), slop
    )
    expected = {
        (doc_id, pos)
        for doc_id, doc in enumerate(docs)
        for start in range(len(doc))
        for end in range(start + 1, min(len(doc), start + len(phrase) + slop) + 1)
        if contains_subsequence(doc[start:end], phrase)
        and not contains_subsequence(doc[start + 1 : end], phrase)
        and not contains_subsequence(doc[start : end - 1], phrase)
        for pos in range(start, end)
    }
    covered = [
        (m["doc_id"], pos)
        for m in matches.to_pylist()
        for pos in range(m["start"], m["end"])
    ]
    assert covered == sorted(expected)


def test_report_matches_brute_force_on_stored_tables(spark, medium):
    docs = read_stored_rows(medium, "documents", "doc_id", "text")
    expected = [
        (*row[:4], hashlib.sha256(",".join(row[4]).encode()).hexdigest(), row[5])
        for row in brute_force_decontaminate(
            docs, read_stored_rows(medium, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, medium.folder), expected)
