"""Chat formatting: tokenize conversations and build a loss mask over the assistant's turns.

Each conversation is encoded whole, or split at markers if it is very long, so its tokens match
those the model will see at inference. The mask is derived from token offsets: both offsets and
turns are sorted, so two binary searches per turn find its token range.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.chat_template import (
    FOREIGN_CONTROL_TOKENS,
    MARKERS,
    TURN_END,
    ChatTemplate,
    parse_turns,
    unescape,
)
from touchline.llm.chat_tokens import ChatTokenizer, EncodedText
from touchline.llm.corpus import limit_arrow_batch_size
from touchline.scratch import materialize

_CHARS_PER_BATCH = 2**20
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "formatted_chars": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_PARSED_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "part", *_COUNT_COLUMNS), pa.int64())
    | {"said": pa.binary(), "trained": pa.binary()}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    tokenizer: ChatTokenizer,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_chars: int = 500_000,
) -> DataFrame:
    """Build one training example per conversation from `conv_id`, `turn`, `role` and `text` rows.

    Returns `conv_id`, `formatted`, `formatted_chars`, `token_ids` and a `loss_mask` that is true
    for the texts of `trained_roles`, including their end markers if `train_on_end` is set. A
    conversation longer than `part_chars` is distributed across tasks and returned as multiple rows
    with `whole` set to false. Splits fall on markers, so concatenating the rows in `part` order
    gives the same tokens as encoding the whole conversation.

    Null roles and texts are treated as empty, and a single text is never split or truncated. Null
    turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept as
    separate turns. All rows with a null `conv_id` form one conversation. Empty input returns no
    rows, and extra columns are ignored.
    """
    limit_arrow_batch_size(turns.sparkSession)
    template = ChatTemplate([*FOREIGN_CONTROL_TOKENS, *tokenizer.specials])
    marker_chars = len("".join(MARKERS))

    def encode_turns(rows: list[dict]) -> dict:
        formatted, spans = template.render([(row["role"], row["text"]) for row in rows])
        encoded = tokenizer.encode(formatted)
        loss_spans = [
            (start, end + len(TURN_END) * train_on_end)
            for row, (start, end) in zip(rows, spans)
            if row["role"] in trained_roles
        ]
        return rows[0] | {
            "formatted": formatted,
            "formatted_chars": len(formatted),
            "token_ids": encoded.ids,
            "loss_mask": _build_token_mask(encoded, loss_spans),
        }

    def build_examples(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for _, conversation in groupby(sorted_rows, itemgetter("conv_id")):
            rows, n_chars = [], 0
            for row in conversation:
                if n_chars >= part_chars:
                    yield encode_turns(rows)
                    rows, n_chars = [], 0
                rows.append(row)
                n_chars += len(row["role"]) + len(row["text"]) + marker_chars
            yield encode_turns(rows)

    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]

    def format_turns(partitioned_df: DataFrame, whole: bool) -> DataFrame:
        part = lit(0) if whole else monotonically_increasing_id()
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "part", part
        )
        return _map_rows(sorted_df, build_examples, _FORMATTED_SCHEMA).withColumn(
            "whole", lit(whole)
        )

    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    conv_sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(length("role") + length("text") + marker_chars).alias("chars")
    )
    long_convs = materialize(
        conv_sizes.where(col("chars") > part_chars), "long-conversations"
    )
    join_condition = expr("conv_id <=> long_id")
    short_df = turns.join(long_convs, join_condition, "left_anti").repartition(
        "conv_id"
    )
    long_df = turns.join(long_convs, join_condition, "left_semi").repartitionByRange(
        *sort_keys
    )
    return format_turns(short_df, whole=True).union(format_turns(long_df, whole=False))


def _build_token_mask(
    encoded: EncodedText, spans: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Flag the tokens inside sorted `spans`. Markers are tokens, so no token crosses a boundary."""
    mask = np.zeros(len(encoded.ids), bool)
    positions = range(len(encoded.ids))
    end_token = 0
    for start, end in spans:
        start_token = bisect_left(
            positions, start, end_token, key=lambda i: encoded.span(i)[0]
        )
        end_token = bisect_right(
            positions, end, start_token, key=lambda i: encoded.span(i)[1]
        )
        mask[start_token:end_token] = True
    return mask


def audit_conversations(examples: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Parse formatted conversations to audit for data loss, marker injection and masking errors.

    `turns_sha256` hashes the role, newline, text and newline of each turn parsed from `formatted`.
    `loss_sha256` and `loss_chars` cover the tokens selected by the loss mask, decoded and
    unescaped; with a lossless tokenizer these are exactly the texts of the trained roles. The parts
    of a long conversation are parsed, decoded and counted before the shuffle. SHA-256 is
    sequential, so the bytes to hash then stream through a single task in order, along with each
    part's counts.

    `examples` is the output of `format_conversations`, which has already handled nulls, ties and
    duplicates. A conversation with no trained text gets the digest of the empty string. Empty input
    returns no rows, and extra columns are ignored.
    """

    def parse_part(part: dict) -> dict:
        turns = parse_turns(part["formatted"])
        loss_text = unescape(tokenizer.decode(part["token_ids"][part["loss_mask"]]))
        counts = map(len, (turns, loss_text, part["formatted"], part["token_ids"]))
        return dict(zip(_COUNT_COLUMNS, counts)) | {
            "conv_id": part["conv_id"],
            "part": part["part"],
            "said": "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
            "trained": loss_text.encode(),
        }

    unsplit_audit = _map_rows(
        examples.where("whole"),
        lambda rows: _compute_digests(map(parse_part, rows)),
        _AUDIT_SCHEMA,
    )
    parts = _map_rows(
        examples.where("NOT whole"), lambda rows: map(parse_part, rows), _PARSED_SCHEMA
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_audit.union(_map_rows(sorted_parts, _compute_digests, _AUDIT_SCHEMA))


def _compute_digests(parts: Iterable[dict]) -> Iterator[dict]:
    """Compute the digests and total counts of each conversation from its sorted parts."""
    for conv_id, conversation in groupby(parts, itemgetter("conv_id")):
        turns_hash, loss_hash, totals = (
            hashlib.sha256(),
            hashlib.sha256(),
            dict.fromkeys(_COUNT_COLUMNS, 0),
        )
        for part in conversation:
            turns_hash.update(part["said"])
            loss_hash.update(part["trained"])
            totals = {name: total + part[name] for name, total in totals.items()}
        yield totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _batch_rows(func(_iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert Arrow rows to dicts, with list values as NumPy arrays."""

    def to_python(value: pa.Scalar) -> object:
        is_list = isinstance(value, pa.ListScalar)
        return value.values.to_numpy(zero_copy_only=False) if is_list else value.as_py()

    return (
        {name: to_python(value) for name, value in row.items()}
        for batch in batches
        for row in batch.to_struct_array()
    )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += row["formatted_chars"]
        if n_chars >= _CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
