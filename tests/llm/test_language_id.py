import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from touchline.llm.language_id import (
    document_languages,
    filter_by_language,
    predict_language,
    train_language_model,
)
from touchline.llm.language_model import OneVsOneClassifier

LABELLED_SCHEMA = "lang string, text string"
# Synthetic syllables. The three mock Romance languages differ by only one syllable.
SYLLABLES = {
    "es": "la de co ra ción",
    "pt": "la de co ra ção",
    "it": "la de co ra zione",
    "de": "sch ung ein keit ver",
    "xx": "ка ло ни мо зу",
}


def texts(seed, per_language):
    rng = random.Random(seed)
    return [
        (
            lang,
            " ".join("".join(rng.choices(syllables.split(), k=2)) for _ in range(25)),
        )
        for lang, syllables in SYLLABLES.items()
        for _ in range(per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("es", None),
        ("digits", "123"),
        *texts(1, 1) * 300,
    ]
    return train_language_model(
        table(spark, LABELLED_SCHEMA, texts(1, 60) + edge_cases), texts_per_class=40
    )


def test_model_groups_by_family_and_distinguishes_similar_languages(spark, model):
    assert model.families.classes == ["germanic", "romance", "xx"]
    assert model.languages["romance"].classes == ["es", "it", "pt"]
    held_out = table(spark, LABELLED_SCHEMA, texts(2, 40))
    predictions = collect_sorted_rows(
        held_out.select("lang", predict_language(model, "text")["lang_pred"])
    )
    assert np.mean([lang == predicted for lang, predicted in predictions]) > 0.97


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    train_df = table(
        spark, LABELLED_SCHEMA, (texts(1, 60) + texts(1, 1))[::-1]
    ).repartition(5)
    retrained = train_language_model(
        add_conflicting_columns(train_df, "draw place pair"), texts_per_class=40
    )
    assert np.array_equal(
        retrained.languages["romance"].weights, model.languages["romance"].weights
    )


def test_predicts_and_filters_edge_case_texts(spark, model):
    mixed_language_text = "ción lara " * 100 + "schung einkeit " * 50_000
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?! ²"),
        (None, mixed_language_text),
        (5, "КАЛО"),
        (5, "КАЛО"),
    ]
    docs = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "row found score lang_pred"
    )
    predictions = (
        docs.select(predict_language(model, "text").alias("it"))
        .select("it.*")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "xx",
        "xx",
    ]
    assert [row.score for row in predictions[:3]] == [0] * 3 and all(
        row.score <= 1 for row in predictions
    )
    filtered = filter_by_language(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [None, 5, 5]
    assert filter_by_language(docs, model, ["de"]).count() == 1


def test_one_vs_one_matches_pairwise_voting_and_first_class_wins_ties():
    rng = np.random.default_rng(3)
    classes = list("abcd")
    feature_indices = [0, 2]
    values = np.ones(2)
    for _ in range(300):
        weights = rng.integers(-1, 2, (3, 6)).astype(float)
        margins = dict(
            zip(combinations(classes, 2), weights[feature_indices].sum(axis=0))
        )
        votes = [pair[int(margin < 0)] for pair, margin in margins.items()]
        margins |= {
            (second, first): -margin for (first, second), margin in margins.items()
        }
        min_margins = {
            label: min(m for pair, m in margins.items() if pair[0] == label)
            for label in classes
        }
        best_label = min(
            classes, key=lambda label: (-votes.count(label), -min_margins[label], label)
        )
        expected = best_label, pytest.approx(
            1 / (1 + np.exp(-3 * min_margins[best_label]))
        )
        assert (
            OneVsOneClassifier(classes, weights).winner(feature_indices, values)
            == expected
        )
    tied_classifier = OneVsOneClassifier(list("abc"), np.array([[1.0, -1.0, 1.0]]))
    assert tied_classifier.winner([0], np.ones(1))[0] == "a"


def test_training_clusters_unknown_labels_into_families_and_tolerates_rare_labels(
    spark,
):
    label_map = {"es": "k1", "de": "k2", "pt": "k3"}
    rows = [(label_map[lang], text) for lang, text in texts(1, 30) if lang in label_map]
    rows += [
        ("k4", text.replace("keit", "heid")) for lang, text in rows if lang == "k2"
    ]
    rare_label_rows = [(f"dirt{n}", "some word") for n in range(301)]
    model = train_language_model(
        table(spark, LABELLED_SCHEMA, rows + rare_label_rows),
        max_languages=4,
        max_learned_families=2,
    )
    assert [family.classes for family in model.languages.values()] == [
        ["k1", "k3"],
        ["k2", "k4"],
    ]
    predictions = table(spark, LABELLED_SCHEMA, rows).select(
        "lang", predict_language(model, "text").lang_pred
    )
    assert (
        np.mean(
            [lang == predicted for lang, predicted in collect_sorted_rows(predictions)]
        )
        > 0.97
    )


def test_handles_single_language_and_empty_training_data(spark):
    docs = table(spark, LABELLED_SCHEMA, [("en", "word"), (None, "1")])
    for train_df, expected in ((docs, ("en", 1.0)), (docs.limit(0), ("und", 0.0))):
        model = train_language_model(train_df)
        assert (
            tuple(docs.select(predict_language(model, "text")).first()[0]) == expected
        )
        assert collect_sorted_rows(filter_by_language(docs, model)) == [("en", "word")]
        assert filter_by_language(docs.limit(0), model).isEmpty()


def test_held_out_accuracy_on_stored_tables(spark, medium):
    true_labels = dict(read_stored_rows(medium, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium.folder).collect()
    is_correct = [
        true_labels[row.doc_id] == row.lang_pred for row in predictions if row.held_out
    ]
    expected_split = [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id in true_labels
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected_split)
    assert np.mean(is_correct) > 0.98
