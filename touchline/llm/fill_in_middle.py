"""Reversible fill-in-the-middle (FIM) transform (Bavarian et al., 2022) using block rotation.

Spark derives each document's form and split points from a hash of its id. A task then inserts a
sentinel before each of the three segments in a single byte buffer and swaps segments in place with
three reversals. No shuffle is needed, and retried tasks produce the same samples.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    least,
    length,
    lit,
    sha2,
    struct,
    when,
)

from touchline.errors import InputError
from touchline.llm.corpus import read_corpus, limit_arrow_batch_size

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SWAP_BYTES = 65_536


class Sentinels(NamedTuple):
    """Sentinel strings that mark the start of each of a sample's three segments."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


def _reverse_range(buffer: bytearray, start: int, end: int) -> None:
    while end - start > 2 * _SWAP_BYTES:
        head = slice(start, start + _SWAP_BYTES)
        tail = slice(end - _SWAP_BYTES, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = head.stop, tail.start
    buffer[start:end] = buffer[start:end][::-1]


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap the blocks `start:pivot` and `pivot:` in place."""
    _reverse_range(buffer, start, pivot)
    _reverse_range(buffer, pivot, len(buffer))
    _reverse_range(buffer, start, len(buffer))


def _skip_code_points(buffer: bytearray, offset: int, count: int) -> int:
    """Return the byte offset `count` code points after `offset`."""
    for start in range(offset, len(buffer), _SWAP_BYTES):
        block = np.frombuffer(buffer[start : start + _SWAP_BYTES], np.uint8)
        char_starts = np.flatnonzero(block & 0xC0 != 0x80)
        if count < len(char_starts):
            return start + int(char_starts[count])
        count -= len(char_starts)
    return len(buffer)


def _apply_fim(
    buffer: bytearray, form: str, sizes: tuple[int, int], sentinels: list[bytes]
) -> None:
    prefix_token, middle_token, suffix_token = sentinels
    middle = _skip_code_points(buffer, 0, sizes[0])
    suffix = _skip_code_points(buffer, middle, sizes[1])
    buffer[suffix:suffix] = suffix_token
    buffer[middle:middle] = middle_token
    buffer[:0] = prefix_token
    middle = middle + len(prefix_token)
    suffix = suffix + len(prefix_token) + len(middle_token)
    rotate(buffer, middle if form == PSM else 0, suffix)


def _undo_fim(buffer: bytearray, form: str | None, sentinels: list[bytes]) -> bool:
    """Undo `_apply_fim` in place, or return False if the buffer is not a valid `form` sample."""
    prefix, middle, suffix = map(buffer.find, sentinels)
    has_valid_order = {
        PSM: 0 == prefix < suffix < middle,
        SPM: 0 == suffix < prefix < middle,
    }
    if not has_valid_order.get(form) or any(
        buffer.count(sentinel) > 1 for sentinel in sentinels
    ):
        return False
    rotate(buffer, suffix, middle if form == PSM else prefix)
    for offset, sentinel in sorted(
        zip(map(buffer.find, sentinels), sentinels), reverse=True
    ):
        del buffer[offset : offset + len(sentinel)]
    return True


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `fim_percent` of documents, using the 'spm' form for `spm_percent` of those.

    A 'psm' sample is ordered prefix, suffix, middle and an 'spm' sample suffix, prefix, middle,
    with each segment preceded by its sentinel. Sentinels must not overlap or contain each other;
    otherwise the end of a segment and the following sentinel could form a spurious sentinel.
    """

    seed: int = 1
    fim_percent: int = 90
    spm_percent: int = 20
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise InputError(
                    f"the sentinels {left!r} and {right!r} cannot be told apart"
                )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the `form`, `fim_text`, `prefix_chars` and `middle_chars` columns.

        The form and split points depend only on the seed, `doc_id` and the length of `text`, and
        splits fall on code point boundaries. A text that is null, empty or contains a sentinel
        stays 'plain': `fim_text` is the original text (null as empty) and both sizes are null.
        Equal split points give an empty middle. Texts of any length are processed in full, using a
        single copy. A null id is hashed as an empty string, duplicate rows get the same sample, and
        empty input returns no rows. Existing columns pass through, except that any with the same
        name as one of the four new columns are overwritten.
        """
        limit_arrow_batch_size(docs.sparkSession)
        sentinels = [sentinel.encode() for sentinel in self.sentinels]

        @arrow_udf("binary")
        def apply_fim_udf(texts: pa.Array, plans: pa.Array) -> pa.Array:
            buffers = [bytearray(text.as_buffer()) for text in texts]
            for buffer, plan in zip(buffers, plans.to_pylist()):
                if plan["form"] != PLAIN:
                    _apply_fim(
                        buffer,
                        plan["form"],
                        (plan["prefix"], plan["middle"]),
                        sentinels,
                    )
            return pa.array(buffers, pa.binary())

        text = coalesce("text", lit(""))
        plan = col("form")
        sample = apply_fim_udf.asNondeterministic()(text.cast("binary"), plan)
        return docs.withColumn("form", self._plan(text)).withColumns(
            {
                "form": plan["form"],
                "prefix_chars": plan["prefix"],
                "middle_chars": plan["middle"],
                "fim_text": sample.cast("string"),
            }
        )

    def restore(self, fim_text: Column, form: Column) -> Column:
        """Restore the original text from `fim_text` and `form`; null if invalid for that form."""
        sentinels = [sentinel.encode() for sentinel in self.sentinels]

        def restore_text(sample: pa.Scalar, form: str | None) -> bytearray | None:
            buffer = bytearray(sample.as_buffer())
            return (
                buffer if form == PLAIN or _undo_fim(buffer, form, sentinels) else None
            )

        @arrow_udf("binary")
        def undo_fim_udf(samples: pa.Array, forms: pa.Array) -> pa.Array:
            pairs = zip(samples, forms.to_pylist())
            texts = [
                restore_text(sample, form) if sample.is_valid else None
                for sample, form in pairs
            ]
            return pa.array(texts, pa.binary())

        return undo_fim_udf(fim_text.cast("binary"), form).cast("string")

    def _plan(self, text: Column) -> Column:
        """Derive the `form` and the `prefix` and `middle` lengths from a single SHA-256 digest."""
        doc_id = coalesce(col("doc_id").cast("string"), lit(""))
        digest = sha2(concat(lit(f"{self.seed}:"), doc_id), 256)
        hashes = [
            conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
        ]
        split_a, split_b = (
            hash_value % (length(text) + 1) for hash_value in hashes[:2]
        )
        use_fim = (text != "") & (hashes[2] % 100 < self.fim_percent)
        for sentinel in self.sentinels:
            use_fim &= ~text.contains(sentinel)
        fim_form = when(hashes[3] % 100 < self.spm_percent, SPM).otherwise(PSM)
        return struct(
            when(use_fim, fim_form).otherwise(PLAIN).alias("form"),
            when(use_fim, least(split_a, split_b)).alias("prefix"),
            when(use_fim, F.abs(split_a - split_b)).alias("middle"),
        )


def audit_samples(samples: DataFrame, fim: FillInMiddle) -> DataFrame:
    """Return each `transform` row's sizes and the SHA-256 digests of its sample and restored text.

    Other columns are dropped.
    """
    restored = fim.restore(col("fim_text"), col("form"))
    return samples.select(
        "doc_id",
        coalesce(length("text"), lit(0)).cast("long").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("fim_text", 256).alias("output_sha256"),
        sha2(restored, 256).alias("restored_sha256"),
    )


def fill_in_middle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the FIM transform over all documents and return digests to verify the round trip."""
    fim = FillInMiddle()
    return audit_samples(fim.transform(read_corpus(spark, data_dir, "documents")), fim)
