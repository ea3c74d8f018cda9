"""Test that fill-in-the-middle samples match a string-slicing reference and round-trip."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCS_SCHEMA,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan
from touchline.errors import InputError
from touchline.llm.fill_in_middle import (
    FillInMiddle,
    Sentinels,
    audit_samples,
    fill_in_middle_audit,
    rotate,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    " \n",
    "é𝄞中\x00" * 9,
    "<P",
    "<<S",
    "a<M>b",
    "<" * 30,
    "P>S>M>" * 5,
]


def compute_expected_split(doc_id, text):
    text, digest = (
        text or "",
        sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix = f"<P>{text[:low]}"
    middle = f"<M>{text[low:high]}"
    suffix = f"<S>{text[high:]}"
    if (
        not text
        or h3 % 100 >= 90
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
    ):
        return "plain", None, None, text
    if h4 % 100 < 20:
        return "spm", low, high - low, suffix + prefix + middle
    return "psm", low, high - low, prefix + suffix + middle


def compute_expected_audit(doc_id, text):
    *split_info, sample = compute_expected_split(doc_id, text)
    digests = (sha256(value.encode()).hexdigest() for value in (sample, text or ""))
    return doc_id, len(text or ""), *split_info, *digests


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=5), min_size=3, max_size=3),
    st.sampled_from([1, 50_000]),
)
def test_rotate_swaps_adjacent_blocks(blocks, repeats):
    head, left, right = (block * repeats for block in blocks)
    buffer = bytearray(head + left + right)
    rotate(buffer, len(head), len(head) + len(left))
    assert buffer == head + right + left


def test_samples_match_reference_for_edge_case_long_and_duplicate_texts(spark):
    rows = [(n, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]) for n in range(-20, 400)]
    rows += [(None, "no id"), (7, "twice"), (7, "twice")]
    rows += [(n, "ö𝄞 long" * 150_000) for n in range(3)]
    samples = FillInMiddle().transform(table(spark, DOCS_SCHEMA, rows))
    assert_rows_equal(samples, [(*row, *compute_expected_split(*row)) for row in rows])
    assert_rows_equal(
        audit_samples(samples, FillInMiddle()),
        [compute_expected_audit(*row) for row in rows],
    )
    form_counts = Counter(compute_expected_split(*row)[0] for row in rows)
    assert min(form_counts.values()) > 10 and any(
        compute_expected_split(*row)[2] == 0 for row in rows
    )


def test_invalid_utf8_round_trips_with_custom_sentinels(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_middle|>", "«suffix»")
    fim = FillInMiddle(seed=5, fim_percent=100, spm_percent=50, sentinels=sentinels)
    # Synthetic test input with deliberately invalid UTF-8.
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "string(X'8061E2823C503EFFF0') AS text"
    )
    samples = fim.transform(docs)
    restored = fim.restore(col("fim_text"), col("form"))
    results = samples.select(
        "form", restored.cast("binary") == col("text").cast("binary")
    )
    assert_rows_equal(results.distinct(), [("psm", True), ("spm", True)])


def test_restore_returns_null_for_malformed_samples(spark):
    rows = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c", "psm", None),
        ("<P>a<S>c<M>b<M>", "psm", None),
        ("<P>a<S>c<M>b", None, None),
        (None, "psm", None),
    ]
    samples = table(spark, "sample string, form string, text string", rows)
    restored = FillInMiddle().restore(col("sample"), col("form"))
    assert_rows_equal(samples.withColumn("text", restored), rows)


@pytest.mark.parametrize(
    "marks", [("ab", "bc", "x"), ("<a>", "<a>", "x"), ("", "a", "b"), ("aa",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(InputError):
        FillInMiddle(sentinels=Sentinels(*marks))


def test_handles_empty_tables_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, [(1, "some text")]), "form fim_text prefix n"
    )
    samples = FillInMiddle().transform(docs)
    actual = samples.select(
        "prefix", "form", "prefix_chars", "middle_chars", "fim_text"
    )
    assert_rows_equal(actual, [("clash", *compute_expected_split(1, "some text"))])
    assert_rows_equal(
        audit_samples(samples, FillInMiddle()), [compute_expected_audit(1, "some text")]
    )
    assert FillInMiddle().transform(table(spark, DOCS_SCHEMA, [])).count() == 0


def test_audits_all_stored_documents_without_shuffle(spark, small):
    result = fill_in_middle_audit(spark, small.folder)
    docs = read_stored_rows(small, "documents", "doc_id", "text")
    assert_rows_equal(result, [compute_expected_audit(*row) for row in docs])
    assert "Exchange" not in get_executed_plan(result)
