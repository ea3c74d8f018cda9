"""Quality filtering based on text heuristics and similarity to trusted documents.

Similarity is a log-likelihood ratio between two multinomials over hashed n-grams, one fitted on the
trusted documents and one on the raw corpus (following Xie et al., 2023). Counts are pre-aggregated
in each task, so only one row per bucket and task is shuffled, regardless of word or document skew.
The model has a fixed size, and scoring shuffles no text.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
)

from touchline.errors import InputError
from touchline.functions.binding import let
from touchline.llm.arrays import slice_by_size, split_text_batches
from touchline.llm.corpus import materialize_keys, read_corpus, limit_arrow_batch_size
from touchline.llm.ngrams import hashed_ngrams, repeated_word_counts

_BATCH_BYTES = 500_000
# At this many buckets, the collected counts take 100 MB and the model itself takes 32 MB.
_MAX_BUCKETS = 2**22
_SPACE_CHAR = r"[\x20\x09-\x0D]"
_WORD_CHAR = r"[^\x20\x09-\x0D]"


class LikelihoodRatio(NamedTuple):
    """Log ratio of trusted to raw probability for each hash bucket of n-grams up to `order`."""

    log_ratios: np.ndarray
    order: int


class QualityRules(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    It needs at least `min_words` words, with at most `max_repeat_percent` percent of them inside a
    repeated window of `repeat_width` words. Its score must be at least `least_score`, in nats per
    n-gram. A text typical of the corpus scores about 0, so the threshold should be below that.
    """

    min_words: int = 20
    repeat_width: int = 8
    max_repeat_percent: int = 30
    least_score: float = -0.5


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def fit_likelihood_ratio(
    docs: DataFrame, order: int = 2, n_buckets: int = 2**18, smoothing: float = 20.0
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of `text` over all rows and over the `trusted` rows.

    Tokens are runs of letters and digits or runs of punctuation; all tokens that repeat the
    previous token map to one shared token. Each bucket gets `smoothing` raw pseudocounts and a
    proportional number of trusted ones, so sparse buckets have little influence. Every row counts
    in full, including duplicates; a null text has no n-grams and a null flag means untrusted. If
    there are no trusted n-grams, as with empty input, all ratios are 1.
    """
    if not (0 < n_buckets <= _MAX_BUCKETS and order > 0 and smoothing > 0):
        raise InputError(
            f"order and smoothing must be positive, n_buckets 1 to {_MAX_BUCKETS}"
        )
    limit_arrow_batch_size(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            is_trusted = (
                batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for doc_indices, buckets in hashed_ngrams(
                batch["text"].to_pylist(), order, n_buckets
            ):
                np.add.at(raw, buckets, 1)
                np.add.at(target, buckets[is_trusted[doc_indices]], 1)
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    totals = (
        docs.select(_text_bytes().alias("text"), "trusted")
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = np.zeros((2, n_buckets))
    raw[totals["bucket"]], target[totals["bucket"]] = totals["raw"], totals["target"]
    scaled_target = target * (raw.sum() / target.sum()) if target.any() else raw
    return LikelihoodRatio(
        np.log((scaled_target + smoothing) / (raw + smoothing)), order
    )


def _apply_in_batches(
    texts: pa.Array, func: Callable[[Sequence[bytes]], np.ndarray]
) -> pa.Array:
    slices = slice_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
    return pa.array(np.concatenate([func(texts[rows].to_pylist()) for rows in slices]))


def _likelihood_ratio_score(spark: SparkSession, model: LikelihoodRatio) -> Column:
    log_ratios_bc = spark.sparkContext.broadcast(model.log_ratios)
    order = model.order

    def mean_log_ratio(texts: Sequence[bytes]) -> np.ndarray:
        total, ngram_counts = np.zeros((2, len(texts)))
        for doc_indices, buckets in hashed_ngrams(
            texts, order, len(log_ratios_bc.value)
        ):
            total += np.bincount(doc_indices, log_ratios_bc.value[buckets], len(texts))
            ngram_counts += np.bincount(doc_indices, minlength=len(texts))
        return total / np.maximum(ngram_counts, 1)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return _apply_in_batches(texts, mean_log_ratio)

    # Mark the UDF nondeterministic so that a filter on the result does not score each text twice.
    return score_texts.asNondeterministic()(_text_bytes())


def _count_repeated_words(width: int) -> Column:
    @arrow_udf("long")
    def count_repeats(texts: pa.Array) -> pa.Array:
        return _apply_in_batches(
            texts, lambda batch: repeated_word_counts(batch, width)
        )

    return count_repeats.asNondeterministic()(_text_bytes())


def _count_duplicate_lines(text: Column) -> Column:
    """Count duplicate non-blank lines by sorting and comparing neighbours, to scale to long texts."""

    def count_duplicates(lines: Column) -> Column:
        return size(F.filter(lines, lambda line, i: line == get(lines, i - 1)))

    return let(
        sort_array(F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))),
        count_duplicates,
    )


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a `score` and the `base_failed` and `kept` flags for each row's `text`.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols` (any of #*$%&|<>), `n_dup_lines` (non-blank lines equal to an earlier line)
    and `n_repeat_words`. `score` is the mean log ratio of the text's n-grams. `base_failed` is true
    if the text is too short or too repetitive, and `kept` is true if it is neither and meets the
    score threshold. A value exactly at a threshold passes.

    A null or empty text gets 0 for every metric and the score. Long texts are not truncated. The
    result depends only on the text and the model, so duplicate rows get the same result. Empty
    input gives empty output. Other columns pass through unless a new column has the same name.
    """
    if rules.repeat_width < 1:
        raise InputError("a repeated window needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    text = coalesce("text", lit(""))
    metrics = {
        "n_words": regexp_count(text, lit(f"{_WORD_CHAR}++")),
        "word_chars": length(regexp_replace(text, _SPACE_CHAR, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(rules.repeat_width),
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        docs.withColumns(
            {name: metric.cast("long") for name, metric in metrics.items()}
            | {"score": _likelihood_ratio_score(docs.sparkSession, model)}
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("score") >= rules.least_score))
    )


def label_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's `text` with a `trusted` flag: labelled high quality and not as toxic.

    An id that is null, unlabelled or has any negative label is not trusted.
    """
    is_trusted = expr("bool_and(quality <=> 1 AND NOT toxic <=> 1)")
    doc_labels = labels.groupBy("doc_id").agg(is_trusted.alias("trusted"))
    trusted_ids = materialize_keys(doc_labels.where("trusted"), "trusted-ids")
    return (
        docs.select("doc_id", "text")
        .join(trusted_ids, "doc_id", "left")
        .select("text", "trusted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using trusted documents as the target."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_likelihood_ratio(
        label_trusted_texts(docs, read_corpus(spark, data_dir, "labels"))
    )
    return evaluate_quality(docs, model).drop("text")
