"""Hierarchical language identification: predict the family, then the language within it.

A flat classifier gives little weight to the details that separate related languages. Here each pair
of related languages has its own linear SVM, and only the pairs in the predicted family are scored.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    crc32,
    desc,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from touchline.llm.corpus import read_corpus, limit_arrow_batch_size
from touchline.llm.language_model import (
    N_FEATURES,
    Featurizer,
    LanguageModel,
    OneVsOneClassifier,
    cluster_profiles,
    mean_features,
    train_svm,
)
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize

log = logging.getLogger(__name__)

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_LETTER = r"\p{L}"
_ENTRY = pa.schema(
    {"lang": pa.string(), "pair": pa.int32(), "sign": pa.int32(), "quota": pa.int32()}
)


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_class: int = 1500,
    max_languages: int = 300,
    max_learned_families: int = 40,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `labelled`; no other column is read.

    Each SVM is fitted in its own task on at most `texts_per_class` distinct texts per class. The
    texts with the lowest hashes are used, so partitioning and duplicates do not affect the model.
    Rows with a null label or no letters are ignored.

    The model takes 64 KB per pair of families and per pair of related languages. To bound its size,
    labels missing from `families` each get their own family only if there are at most
    `max_learned_families` of them; otherwise they are clustered into that many by n-gram profile.
    Only the `max_languages` labels with the most sampled texts are learned, with ties broken in
    code point order. Rarer labels, which are mostly noise, are dropped.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    sample = materialize(_sample_by_hash(labelled, texts_per_class), "language-sample")
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    ranked = (
        sample.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(ranked) > max_languages:
        log.warning("Labels as rare as %r are not learned", ranked[-1].lang)
    languages = sorted(row.lang for row in ranked[:max_languages])
    unlisted = [language for language in languages if language not in family_by_lang]
    if len(unlisted) > max_learned_families:
        family_by_lang |= _cluster_language_families(
            sample, unlisted, max_learned_families
        )
    members = defaultdict(list)
    for language in languages:
        members[family_by_lang.get(language, language)].append(language)

    # One mapping per classifier, from each class to the languages that supply its training texts.
    class_maps = [
        members,
        *({code: [code] for code in codes} for codes in members.values()),
    ]
    pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    weights = iter(_fit_pairs(sample, pairs, texts_per_class))

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        columns = np.array(
            [next(weights) for _ in combinations(classes, 2)], np.float32
        )
        return OneVsOneClassifier(
            classes, np.ascontiguousarray(columns.reshape(-1, N_FEATURES).T)
        )

    family_clf, *language_clfs = [
        build_classifier(list(class_map)) for class_map in class_maps
    ]
    return LanguageModel(family_clf, dict(zip(members, language_clfs)))


def _cluster_language_families(
    sample: DataFrame, languages: list[str], n_families: int
) -> dict[str, str]:
    """Cluster `languages` into `n_families` of similar size, each named after its first member."""

    def compute_profile(texts: pa.Table) -> pa.Table:
        profile = mean_features(map(_decode, texts.sort_by("place")["text"]))
        return pa.table({"lang": texts["lang"][:1], "profile": [profile.tobytes()]})

    grouped = sample.where(col("lang").isin(languages)).groupBy("lang")
    buffers = dict(
        grouped.applyInArrow(compute_profile, "lang string, profile binary").collect()
    )
    profiles = np.array([np.frombuffer(buffers[language]) for language in languages])
    clusters = cluster_profiles(profiles, np.arange(len(languages)), n_families)
    return {
        languages[idx]: languages[min(cluster)]
        for cluster in clusters
        for idx in cluster
    }


def _sample_by_hash(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts per language by hash rank, prefiltering to about 2x."""
    texts = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        "lang", "text", shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    )
    cutoff = 2.0**63 * (2 * limit + 20) / approx_count_distinct("draw")
    cutoffs = materialize(
        texts.groupBy("lang").agg(cutoff.alias("cutoff")), "language-cutoffs"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    candidates = (
        lookup_join(texts, cutoffs, ["lang"], "inner")
        .where("draw <= cutoff")
        .distinct()
    )
    return candidates.select("lang", "text", rank.alias("place")).where(
        col("place") <= limit
    )


def _fit_pairs(
    sample: DataFrame,
    pairs: Sequence[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> np.ndarray:
    """Return one row of SVM weights per pair, with the pair's first group as the positive class."""
    entries = [
        {
            "lang": code,
            "pair": idx,
            "sign": sign,
            "quota": max(1, texts_per_class // len(codes)),
        }
        for idx, pair in enumerate(pairs)
        for codes, sign in zip(pair, (1, -1))
        for code in codes
    ]
    pair_lookup = sample.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries, _ENTRY)
    )
    fitted = (
        sample.join(broadcast(pair_lookup), "lang")
        .where("place <= quota")
        .groupBy("pair")
        .applyInArrow(_fit_pair, "pair int, weights binary")
    )
    packed = b"".join(weights for _, weights in sorted(fitted.collect()))
    return np.frombuffer(packed, np.float32).reshape(-1, N_FEATURES)


def _fit_pair(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    weights = train_svm(
        list(map(_decode, examples["text"])), examples["sign"].to_pylist()
    )
    return pa.table({"pair": examples["pair"][:1], "weights": [weights.tobytes()]})


def _decode(text: pa.Scalar) -> str:
    return str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""


def predict_language(model: LanguageModel, text: Column | str) -> Column:
    """Return a struct of `lang_pred` and a `score` from 0 to 1, where 0.5 is the decision boundary.

    Texts are never truncated. A null text or one without letters yields `und` with score 0, as does
    every text if the model was trained on no rows. Ties resolve to the first label in code point
    order.
    """
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("struct<lang_pred string, score double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurize = Featurizer()
        for texts in batches:
            yield pa.array(
                [model.predict(featurize(_decode(raw))) for raw in texts], result_type
            )

    # Mark the UDF nondeterministic so that a filter on the prediction does not evaluate it twice.
    return identify.asNondeterministic()(text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.55,
) -> DataFrame:
    """Keep the rows whose `text` is in one of `languages` (default: any), preserving all columns.

    Texts with no letters or a score below `min_score` are dropped. An empty model keeps every text
    that has letters. Duplicate rows are kept or dropped together, and empty input gives empty
    output. The score only compares the model's languages, so a text in an unseen language may be
    accepted as the most similar known one.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER))
    supported = [code for family in model.languages.values() for code in family.classes]
    scored = docs.select(
        struct("*").alias("row"), predict_language(model, "text").alias("found")
    )
    is_allowed = col("found.lang_pred").isin(
        supported if languages is None else list(languages)
    )
    return scored.where(is_allowed & (col("found.score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_corpus(spark, data_dir, "documents")
    model = train_language_model(docs.where(fold != 0))
    prediction = predict_language(model, "text").alias("found")
    return docs.select("doc_id", (fold == 0).alias("held_out"), prediction).select(
        "doc_id", "held_out", "found.*"
    )
