"""The pages here are synthetic test data, and their malformed HTML is intentional."""

import random
import re
import time
from html import unescape

import pytest

from tests.llm.support import read_stored_rows, table, add_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan
from touchline.llm import html_blocks
from touchline.llm.html_blocks import CONTENT, UNMARKED, text_blocks
from touchline.llm.main_text import (
    STOP_WORDS,
    BlockRules,
    extract_main_text,
    page_main_texts,
)

LONG_PARAGRAPH = (
    "The river is wide at the foot of the hill and it runs to the sea. " * 4 + "End."
)
MEDIUM_PARAGRAPH = (
    "It was a cold day in the north, and the boats of the town were kept in port."
)
NO_STOPWORD_TEXT = (
    "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda omicron sigma tau"
)
NAV_LINKS_HTML = "<div><a href=/>Home</a> | <a href=/news>All the news</a></div>"
BOILERPLATE_HTML = f"""<header><h1>Site</h1></header><nav>{LONG_PARAGRAPH}</nav><aside>{LONG_PARAGRAPH}</aside>
    <div id=cookieNotice>{LONG_PARAGRAPH}</div><form>{LONG_PARAGRAPH}</form><div hidden>{LONG_PARAGRAPH}</div>
    <section class=comments><article>{LONG_PARAGRAPH}</article></section><footer>{LONG_PARAGRAPH}</footer>"""

CASES = [
    (None, []),
    ("", []),
    (BOILERPLATE_HTML + NAV_LINKS_HTML, []),
    (
        f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>Short.<p>{NO_STOPWORD_TEXT}",
        ["Title", "Short.", NO_STOPWORD_TEXT],
    ),
    (
        "<main><p>One.</p><div class='ad-slot'>Buy!</div><p>Two.</p></main>",
        ["One.", "Two."],
    ),
    (
        f"<article><header><h1><a href=/>Title</a></h1></header><p>{LONG_PARAGRAPH}<h2>More</h2>{NAV_LINKS_HTML}",
        ["Title", LONG_PARAGRAPH],
    ),
    (
        f"{NAV_LINKS_HTML}<h2>Head</h2><p>{LONG_PARAGRAPH}<div>Between.</div><p>{MEDIUM_PARAGRAPH}<p>Last.</p>{NAV_LINKS_HTML}<p>Imprint",
        ["Head", LONG_PARAGRAPH, "Between.", MEDIUM_PARAGRAPH, "Last."],
    ),
    (
        f"<p>{LONG_PARAGRAPH}</p><div>{NO_STOPWORD_TEXT}</div><div>{MEDIUM_PARAGRAPH}</div>{NAV_LINKS_HTML}",
        [LONG_PARAGRAPH],
    ),
    (f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}</p>{NAV_LINKS_HTML}", [MEDIUM_PARAGRAPH]),
    (
        f"<div class='page has-sidebar'><p>{LONG_PARAGRAPH}</p></div><article>Teaser</article>",
        [LONG_PARAGRAPH],
    ),
    (
        "<ARTICLE><script>x = '<p>no'</script><!-- <p>no --><P title='>'>a&amp;lt;&#x42;&nbsp; "
        "<b>c</B>d<br>e<br> <br>f 1 < 2 &#" + "9" * 5000 + ";<a href='cut",
        ["a&lt;B cd e", "f 1 < 2 \ufffd"],
    ),
    ("<article><pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
    (
        f"<form id=page>{NAV_LINKS_HTML}<h1>Title</h1><p>{LONG_PARAGRAPH}</p>{BOILERPLATE_HTML}</form>",
        ["Title", LONG_PARAGRAPH],
    ),
    (
        f"<div class=sidebar-layout>{BOILERPLATE_HTML}<article class='post comments-open'><h1>Title</h1>"
        + f"<p>{LONG_PARAGRAPH}" * 9,
        ["Title", *[LONG_PARAGRAPH] * 9],
    ),
    (
        f"<div class=ad>Never closed<article><h1>Title</h1><p>{MEDIUM_PARAGRAPH}</article>",
        ["Title", MEDIUM_PARAGRAPH],
    ),
    (
        f"<h1>Title</h1><p>{MEDIUM_PARAGRAPH}</p><div id=comments><h1>Replies</h1><p>{LONG_PARAGRAPH}",
        ["Title", MEDIUM_PARAGRAPH],
    ),
    (f"<aside><h1>About</h1><p>{LONG_PARAGRAPH}</aside>", []),
    (f"<div hidden><h1>Title</h1><p>{LONG_PARAGRAPH}</div>", []),
    ("<article>" + "<p>x" * 30_000, ["x"] * 30_000),
]


def test_extracts_main_text_for_each_page_layout(spark):
    indexed_cases = [*enumerate(CASES), (None, CASES[3]), (None, CASES[3])]
    pages = table(
        spark,
        "page_id bigint, html string",
        [(n, html) for n, (html, _) in indexed_cases],
    )
    actual = extract_main_text(add_conflicting_columns(pages, "text label"))
    assert_rows_equal(
        actual, [(n, "\n".join(blocks), "clash") for n, (_, blocks) in indexed_cases]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_article_markup_preserves_prose_and_excludes_teasers(spark):
    header = "<div class=post-header><h1>Title</h1><p>By Ann</p></div>"
    body = f"<p>{LONG_PARAGRAPH}</p>" * 2
    teasers = f"<article><p>{MEDIUM_PARAGRAPH}</p></article>" * 3
    cases = [
        (
            f"{header}<div class=text>{body}</div>",
            ["Title", "By Ann", LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"{header}{NAV_LINKS_HTML}<div class=text>{MEDIUM_PARAGRAPH}</div>{BOILERPLATE_HTML}",
            ["Title", "By Ann", MEDIUM_PARAGRAPH],
        ),
        (f"<main>{body}</main>{teasers}", [LONG_PARAGRAPH, LONG_PARAGRAPH]),
        (
            f"{teasers}<div>{body}</div>{NAV_LINKS_HTML}<p>Imprint",
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<main>{body}<pre>{NO_STOPWORD_TEXT}</pre></main>{teasers}",
            [LONG_PARAGRAPH, LONG_PARAGRAPH, NO_STOPWORD_TEXT],
        ),
        (
            f"<main><p>Sign in<article><h1>Title</h1>{body}</article>",
            ["Title", LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
    ]
    rows = [(n, html) for n, (html, _) in enumerate(cases)]
    actual = extract_main_text(table(spark, "page_id bigint, html string", rows))
    assert_rows_equal(
        actual, [(n, "\n".join(blocks)) for n, (_, blocks) in enumerate(cases)]
    )


def extract_texts(spark, html_pages, rules=BlockRules()):
    pages = table(spark, "page_id bigint, html string", enumerate(html_pages))
    return [row.text for row in sorted(extract_main_text(pages, rules).collect())]


def test_preserves_articles_with_boilerplate_like_attributes_or_unknown_language(spark):
    russian = (
        "Река широка у подножия холма и течёт через луга прямо к морю. " * 4 + "Конец."
    )
    polish = (
        "Rzeka jest szeroka u podnóża wzgórza i płynie przez łąki ku morzu. " * 4
        + "Koniec."
    )
    title = "<h1>Title</h1>"
    body = f"<p>{LONG_PARAGRAPH}</p>"
    cases = {
        f"<main>{title}<article class='post comments-open'>{body}": [
            "Title",
            LONG_PARAGRAPH,
        ],
        f"<article>{title}<div class='article-body share-enabled'>{body}": [
            "Title",
            LONG_PARAGRAPH,
        ],
        f"<article>{body}<section id=binary-search><h2>Sub</h2>{body}": [
            LONG_PARAGRAPH,
            "Sub",
            LONG_PARAGRAPH,
        ],
        f"{title}<div class='widget widget-theme-post-content'>{body}": [
            "Title",
            LONG_PARAGRAPH,
        ],
        f"<form>{NAV_LINKS_HTML}<h2>Title</h2>{body}<div>Send</div></form>": [
            "Title",
            LONG_PARAGRAPH,
        ],
        f"{NAV_LINKS_HTML}<div>{russian}</div>{NAV_LINKS_HTML}<div>Вход</div>": [
            russian
        ],
        f"{NAV_LINKS_HTML}<div>{polish}</div>{BOILERPLATE_HTML}": [polish],
        f"<main>{body}</main>"
        + f"<article><h2>Buy</h2><p>{MEDIUM_PARAGRAPH}</article>"
        * 40: [LONG_PARAGRAPH],
        f"<article>{body}<div class=acme-share>Share</div>{body}": [
            LONG_PARAGRAPH,
            LONG_PARAGRAPH,
        ],
        f"<article>{body}<ol class=user-comments-list><li class=content>{LONG_PARAGRAPH}": [
            LONG_PARAGRAPH
        ],
    }
    assert extract_texts(spark, cases) == [
        "\n".join(blocks) for blocks in cases.values()
    ]


def test_stop_words_distinguish_similar_blocks(spark):
    html_pages = [
        f"<div>{LONG_PARAGRAPH}</div><div>{NO_STOPWORD_TEXT} {NO_STOPWORD_TEXT} {NO_STOPWORD_TEXT}</div>"
    ]
    assert extract_texts(spark, html_pages) == [LONG_PARAGRAPH]
    custom_rules = BlockRules(stop_words=frozenset(NO_STOPWORD_TEXT.split()[:5]))
    assert extract_texts(spark, html_pages, custom_rules) == [
        f"{NO_STOPWORD_TEXT} {NO_STOPWORD_TEXT} {NO_STOPWORD_TEXT}"
    ]


def by_plain_passes(html):
    blocks = text_blocks(html)
    is_boilerplate = [
        b.standing == html_blocks.FURNITURE or b.link_share > 0.5 for b in blocks
    ]
    block_words = [block.text.lower().split(" ") for block in blocks]
    stop_word_ratios = [
        sum(word in STOP_WORDS for word in words) / len(words) for words in block_words
    ]
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if len(block.text) >= 70 and not is_boilerplate[i]
    ]
    if (
        sum(len(blocks[i].text) * (stop_word_ratios[i] - 0.12) for i in prose_indices)
        < 0
    ):
        stop_word_ratios = [1.0] * len(blocks)

    def classify_context_free(i, block):
        is_content = block.standing == CONTENT
        if is_content and block.tag == "h1":
            return "good"
        if i not in prose_indices:
            return (
                "bad"
                if is_boilerplate[i]
                else "inner" if is_content and not is_heading(block) else "short"
            )
        if stop_word_ratios[i] >= 0.2 and (is_content or len(block.text) >= 200):
            return "good"
        return "fair" if is_content or stop_word_ratios[i] >= 0.12 else "bad"

    def is_heading(block):
        return bool(re.fullmatch("h[1-6]", block.tag))

    def get_good_neighbours(i):
        directions = range(i - 1, -1, -1), range(i + 1, len(blocks))
        nearest = [
            [n for n in direction if labels[n] in ("good", "bad")][:1]
            for direction in directions
        ]
        return [n for (n,) in filter(None, nearest) if labels[n] == "good"]

    def get_eligible_neighbours(i):
        block = blocks[i]
        is_eligible = [
            block.standing >= UNMARKED or other.region == block.region
            for other in blocks
        ]
        return [n for n in get_good_neighbours(i) if is_eligible[n]]

    def should_keep_fair_block(i, block):
        good_blocks = [other for other, label in zip(blocks, labels) if label == "good"]
        max_standing = max(
            b.standing for b, label in zip(blocks, labels) if label in ("fair", "inner")
        )
        return (
            len(get_good_neighbours(i)) == 2
            or (labels[i] == "fair" and get_eligible_neighbours(i))
            or (
                block.standing == CONTENT
                and block.region in [other.region for other in good_blocks]
            )
            or (
                all(map(is_heading, good_blocks))
                and block.standing >= min(max_standing, UNMARKED)
            )
        )

    def should_keep_short_block(i, block):
        if is_heading(block):
            return any(n > i for n in get_eligible_neighbours(i))
        tag_parent_pairs = {
            (blocks[n].tag, blocks[n].parent) for n in get_eligible_neighbours(i)
        }
        return len(get_eligible_neighbours(i)) == 2 or (
            block.tag == "p" and ("p", block.parent) in tag_parent_pairs
        )

    labels = [classify_context_free(i, block) for i, block in enumerate(blocks)]
    for pending_labels, should_keep in (
        (("fair", "inner"), should_keep_fair_block),
        (("short",), should_keep_short_block),
    ):
        labels = [
            (
                ("good" if should_keep(i, blocks[i]) else "bad")
                if label in pending_labels
                else label
            )
            for i, label in enumerate(labels)
        ]
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == "good"
    )


def test_both_passes_match_reference_on_random_layouts(spark):
    rng = random.Random(7)
    container_tags = [
        "div",
        "div",
        "article",
        "main",
        "nav",
        "form",
        "div class=ad",
        "div id=my-search",
    ]
    leaf_templates = [
        f"<{tag}>{{}}</{tag}>" for tag in ("p", "p", "p", "div", "li", "h1", "h2")
    ]

    def generate_layout(depth):
        if depth == 0 or rng.random() < 0.5:
            return rng.choice(leaf_templates).format(
                rng.choice(
                    [
                        LONG_PARAGRAPH,
                        MEDIUM_PARAGRAPH,
                        NO_STOPWORD_TEXT,
                        NAV_LINKS_HTML,
                        "One",
                        "Two",
                    ]
                )
            )
        tag = rng.choice(container_tags)
        children = (generate_layout(depth - 1) for _ in range(rng.randrange(5)))
        return f"<{tag}>{''.join(children)}</{tag.split()[0]}>"

    html_pages = ["".join(generate_layout(3) for _ in range(4)) for _ in range(1500)]
    assert extract_texts(spark, html_pages) == list(map(by_plain_passes, html_pages))


def test_extracts_prose_from_stored_pages_without_article_markup(spark, medium):
    html_pages = [html for (html,) in read_stored_rows(medium, "pages", "html")]
    stripped_pages = [
        re.sub('</?article>| (?:class|id)="[^"]*"', "", html) for html in html_pages
    ]
    pairs = zip(extract_texts(spark, html_pages), extract_texts(spark, stripped_pages))
    blocks = [
        (len(block), block in actual)
        for baseline, actual in pairs
        for block in baseline.split("\n")
    ]
    assert sum(size for size, is_retained in blocks if is_retained) > 0.97 * sum(
        n for n, _ in blocks
    )


@pytest.mark.parametrize(
    "junk", ["<!--", "<a x='", "<script>", "<", "<div>", "<b></i>", "<a b "]
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    text_blocks(junk * 40_000)
    assert time.process_time() - start_time < 10


def test_extracts_full_articles_from_stored_pages_in_single_pass(spark, medium):
    expected = []
    for page_id, url, html in read_stored_rows(
        medium, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    actual = page_main_texts(spark, medium.folder)
    assert_rows_equal(actual, expected)
    assert get_executed_plan(actual).count(
        "cut_into_blocks("
    ) == 1 and "Exchange" not in get_executed_plan(actual)
