"""HTML token patterns and regex-based extraction helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
)

# These patterns behave the same in Java and Python. They require DOTALL and IGNORECASE.
TAG_NAME = r"[a-z][^\s/>]*+"
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
DECLARATION = r"<(?:\?|!(?!--))[^>]*+>?"
SCRIPT_OR_STYLE = "|".join(
    rf"<{name}(?=[\s/>]){ATTRIBUTES}(?:[^<]++|<(?!/{name}[\s/>]))*+"
    for name in ("script", "style")
)
# Entities produced by HTML escaping. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


def extract_html_comments(html: Column | str) -> Column:
    """Extract the text of each HTML comment, in document order.

    Unclosed comments and comment markers inside scripts, style sheets or tags are ignored. To do
    so, each match is anchored at the end of the previous one and skips over whole tags.
    """
    non_comment = (
        rf"[^<]++|{SCRIPT_OR_STYLE}|</?{TAG_NAME}{ATTRIBUTES}|{DECLARATION}|<(?!!--)"
    )
    return regexp_extract_all(html, lit(rf"(?is)\G(?:{non_comment})*+<!--(.*?)-->"), 1)


def extract_page_title(html: Column | str) -> Column:
    """Extract the first title element's text with XML entities decoded, or null if blank."""
    title = regexp_extract(html, r"(?i)<title(?:\s[^<>]*+)?>([^<]*+)", 1)
    for entity, char in _ENTITIES.items():
        title = replace(title, lit(entity), lit(char))
    return nullif(btrim(title, lit(" \t\r\n")), lit(""))


def contains_table_tag(html: Column) -> Column:
    """Check whether the text contains '<table', ignoring case."""
    return html.contains("<table") | html.rlike("(?i)<table")
