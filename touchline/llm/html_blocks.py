"""Split an HTML page into text blocks and classify each block from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Markup-based block classes, in order: boilerplate, possible boilerplate, no markup signal, and
# main content.
FURNITURE, DOUBTFUL, UNMARKED, CONTENT = range(-2, 2)

# Every alternative also terminates at end of input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe|template)(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
    | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, ARIA roles and class/id keywords that identify page regions.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words that only describe position or structure, as in comment-list or top-banner.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons col column container form global
    holder icons inline inner item items layout left link links list outer page panel posts primary
    reader right row secondary section signup site slot stories text thread top unit user wrap
    wrapper""".split()
)
# Modifier classes such as has-sidebar or tag-cookies do not describe the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())


class Block(NamedTuple):
    """A block's text, its element, and the markup class (`standing`) of its enclosing `region`."""

    text: str
    link_share: float
    tag: str
    parent: int
    standing: int
    region: int


@dataclass(eq=False)
class _Part:
    """A page region identified by its markup. Its class is resolved after the page is parsed."""

    kind: str
    outer: "_Part | None"
    kinds: frozenset[str]
    region: int = 0
    standing: int = UNMARKED


class _Element(NamedTuple):
    """An open element, with the tag and parent of the block that contains its text."""

    tag: str
    part: _Part
    in_link: bool
    block_tag: str
    block: int
    parent: int


def text_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Block elements and double line breaks end a block. Scripts, styles and comments are skipped.
    """
    page, position = _Page(), 0
    for match in _MARKUP.finditer(html):
        page.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes, position)
    page.add_text(html[position:])
    page.end_block()
    _resolve_region_classes(page.parts, [elem for *_, elem in page.blocks])
    return [
        Block(
            text,
            link_share,
            elem.block_tag,
            elem.parent,
            elem.part.standing,
            elem.part.region,
        )
        for text, link_share, elem in page.blocks
    ]


class _Page:
    def __init__(self):
        self.stack = [_Element("", _Part("page", None, frozenset()), False, "", 0, 0)]
        self.n_open = Counter()
        self.parts = []
        self.blocks = []
        self.pieces = []
        self.link_chars = 0
        self.holder, self.after_break = None, False

    def add_text(self, raw: str) -> None:
        element = self.stack[-1]
        if not raw or "furniture" in element.part.kinds:
            return
        text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.pieces.append(text)
        if not text.isspace():
            self.holder, self.after_break = self.holder or element, False
            self.link_chars += len(" ".join(text.split())) if element.in_link else 0

    def end_block(self) -> None:
        if self.holder and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append((text, self.link_chars / len(text), self.holder))
        self.pieces, self.link_chars, self.holder = [], 0, None

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.add_text(" ")
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag == "svg"):
            return
        if tag == self.stack[-1].tag and tag in ("a", "dd", "dt", "li", "td", "th"):
            self.close(tag)
        parent = self.stack[-1]
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Inside <pre>, a class such as "comment" is syntax highlighting, not a page region.
        part = parent.part
        kind = (
            None if self.n_open["pre"] else _classify_element(tag, attrs, parent.part)
        )
        if kind:
            self.parts.append(
                part := _Part(kind, part, part.kinds | {kind}, element_id)
            )
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        block = (tag, element_id, parent.block) if tag in _BLOCK_TAGS else parent[3:6]
        self.stack.append(_Element(tag, part, in_link, *block))
        self.n_open[tag] += 1
        if kind == "furniture" and tag in _BLOCK_TAGS:
            self.blocks.append(("", 0.0, self.stack[-1]))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self.n_open[tag]
        while open_count and self.n_open[tag] == open_count:
            self.n_open[self.stack.pop().tag] -= 1


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Part
) -> str | None:
    """Return the region kind implied by an element's tag and attributes, or None.

    'named' requires an unambiguous boilerplate name, such as cookie-notice. A boilerplate keyword
    mixed with other words, as in binary-search, or alongside a content name only yields 'doubt'.
    """
    style = attributes.get("style", "").replace(" ", "").lower()
    if "hidden" in attributes or "display:none" in style or tag in _BOILERPLATE_TAGS:
        return "furniture"
    if tag in ("html", "body"):
        return None
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    # Ignore heading ids, which usually just repeat the heading text.
    name_attrs = (
        ("class", "role") if re.fullmatch(r"h\d", tag) else ("class", "role", "id")
    )
    names = " ".join(attributes.get(key, "") for key in name_attrs).split()
    has_boilerplate_name, words = False, set()
    for tokens in (
        {word.lower() for word in _NAME_PART.findall(name)} for name in names
    ):
        if (
            tokens & _BOILERPLATE_WORDS
            and not tokens - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _CONTENT_WORDS
        ):
            has_boilerplate_name = True
        elif not tokens & _QUALIFIERS:
            words |= tokens
    has_content_name = bool(words & _CONTENT_WORDS)
    in_content = has_content_name or parent.kinds & {"article", "content", "main"}
    if (tag == "header" or "header" in words) and not in_content:
        return "furniture"
    if has_boilerplate_name and not has_content_name:
        return "named" if tag in _BLOCK_TAGS else "furniture"
    if tag == "form":
        return "form"
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return "article"
    if has_boilerplate_name or (words & _BOILERPLATE_WORDS and not has_content_name):
        return "doubt"
    return "content" if has_content_name else None


def _resolve_region_classes(parts: list[_Part], elements: list[_Element]) -> None:
    """Set each region's markup class (`standing`) using page-level context.

    A form or named boilerplate region that contains the page title is a page wrapper, so it is only
    DOUBTFUL. So are teasers: articles without the title that are outside the page's main element or
    are one of several.
    """

    def title_rank(heading: _Element) -> tuple:
        kinds = heading.part.kinds
        return (
            heading.block_tag,
            "named" in kinds,
            not kinds & {"article", "content", "main"},
        )

    title = min(
        (e for e in elements if e.block_tag in ("h1", "h2")),
        key=title_rank,
        default=None,
    )
    title_ancestors, part = set(), title and title.part
    while part:
        if title.block_tag == "h1" or part.kind == "form":
            title_ancestors.add(part)
        part = part.outer
    candidates = [
        part
        for part in parts
        if not part.outer.kinds & {"furniture", "named", "article"}
    ]
    kind_counts = Counter(part.kind for part in candidates)
    for part in parts:
        parent = part.outer
        outside_main = kind_counts["main"] and "main" not in part.kinds
        if "furniture" in part.kinds or (
            parent.standing == FURNITURE and part.kind != "main"
        ):
            part.standing = FURNITURE
        elif part.kind in ("form", "named", "doubt"):
            part.standing = (
                DOUBTFUL
                if part.kind == "doubt" or part in title_ancestors
                else FURNITURE
            )
        elif part.kind == "article" and "article" not in parent.kinds:
            is_teaser = part not in title_ancestors and (
                outside_main or kind_counts["article"] > 1
            )
            part.standing = DOUBTFUL if is_teaser else CONTENT
        elif parent.standing == UNMARKED and not outside_main:
            part.standing = CONTENT
        elif parent.standing < UNMARKED and (
            part.kind == "main" or part in title_ancestors
        ):
            part.standing = CONTENT
        else:
            part.standing, part.region = parent.standing, parent.region
