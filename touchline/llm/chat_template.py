"""Chat template rendering and parsing, with escaping to prevent control token injection."""

import re
from collections.abc import Iterable, Sequence

TURN_START, TEXT_START, TURN_END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Control tokens of other common chat formats, which must also be escaped.
FOREIGN_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)


class ChatTemplate:
    """Renders each turn as `<|turn|>role<|text|>text<|end|>`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and every string in `control_tokens`. This prevents a tokenizer from
    matching them as control tokens, and `unescape` restores the original.
    """

    def __init__(self, control_tokens: Iterable[str] = FOREIGN_CONTROL_TOKENS):
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in sorted({*MARKERS, *control_tokens})
            if len(token) > 1
        ]
        self.needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self.needs_backslash.sub(r"\g<0>\\", text)

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the code point span of each turn's text."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{TURN_START}{self.escape(role)}{TEXT_START}"
            body = self.escape(text)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            segments += [header, body, TURN_END]
            offset = spans[-1][1] + len(TURN_END)
        return "".join(segments), spans


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
