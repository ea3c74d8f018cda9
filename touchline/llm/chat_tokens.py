"""Tokenizers that treat chat template markers as special tokens and report token offsets."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer

from touchline.errors import InputError
from touchline.llm.chat_template import MARKERS

# Pre-tokenization pattern and special token of the public 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
_MAX_WHITESPACE_RUN = 2**19
_WHITESPACE_RUN = re.compile(r"\s{2,}")


class EncodedText(NamedTuple):
    """Token `ids` and a `span` function that maps a token position to its code point range."""

    ids: np.ndarray
    span: Callable[[int], tuple[int, int]]


class RankTokenizer:
    """Byte-level BPE tokenizer for a `.tiktoken` rank file; special token ids follow the ranks.

    Token bytes concatenate to the original text, so offsets are cumulative sums of token lengths.
    The split pattern cannot handle a million consecutive whitespace characters, so long runs are
    encoded losslessly in chunks of 2**19 characters.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self.specials = [END_OF_TEXT, *MARKERS]
        self._first_special = max(ranks.values()) + 1
        special_ids = {
            text: i for i, text in enumerate(self.specials, self._first_special)
        }
        self._bpe = tiktoken.Encoding(
            path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
        )
        # Per token id: the number of characters that start in the token, and that overlap it.
        self._begun, self._touched = np.zeros((2, self._bpe.n_vocab), np.int16)
        for token, token_id in (
            ranks | {text.encode(): i for text, i in special_ids.items()}
        ).items():
            is_start = [not 0x80 <= byte < 0xC0 for byte in token]
            self._begun[token_id], self._touched[token_id] = sum(is_start), 1 + sum(
                is_start[1:]
            )

    def encode(self, text: str) -> EncodedText:
        parts = [
            self._bpe.encode_to_numpy(chunk, allowed_special="all")
            for chunk in _split_long_whitespace(text)
        ]
        ids = np.concatenate(parts).view(np.int32)
        ends = np.cumsum(self._begun[ids], dtype=np.int64)
        return EncodedText(ids, lambda i: (ends[i] - self._touched[ids[i]], ends[i]))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping special tokens."""
        return self._bpe.decode(ids[ids < self._first_special].tolist())

    def id_to_token(self, token_id: int) -> str:
        return self._bpe.decode([token_id])


class JsonTokenizer:
    """Tokenizer for any `tokenizers` file; several times slower than the same `RankTokenizer`."""

    def __init__(self, path: str):
        self._model = Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in MARKERS]
        )
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.specials = [token.content for token in added_tokens if token.special]

    def encode(self, text: str) -> EncodedText:
        encoding = self._model.encode(text, add_special_tokens=False)
        return EncodedText(np.array(encoding.ids, np.int32), encoding.token_to_chars)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping special tokens."""
        return self._model.decode(ids.tolist())

    def id_to_token(self, token_id: int) -> str:
        return self._model.id_to_token(token_id)


ChatTokenizer = RankTokenizer | JsonTokenizer


def load_tokenizer(path: str | None = None) -> ChatTokenizer:
    """Load a `.tiktoken` or `tokenizers` file, defaulting to the 50k BPE in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
    path = path or f"{os.environ['TOKENIZER_DIR']}/{_DEFAULT_TOKENIZER_FILE}"
    return RankTokenizer(path) if path.endswith(".tiktoken") else JsonTokenizer(path)


def _split_long_whitespace(text: str) -> Iterator[str]:
    """Yield chunks of `text`, splitting only whitespace runs longer than `_MAX_WHITESPACE_RUN`."""
    start = 0
    if len(text) > _MAX_WHITESPACE_RUN:
        for run in _WHITESPACE_RUN.finditer(text):
            for end in range(
                run.start() + _MAX_WHITESPACE_RUN, run.end(), _MAX_WHITESPACE_RUN
            ):
                yield text[start:end]
                start = end
    yield text[start:]
