"""Main text extraction from web pages with two rule-based passes (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
The second classifies the unresolved blocks from their nearest resolved neighbours. Python only
splits pages into blocks; the rules are Spark expressions, and no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    concat,
    exists,
    flatten,
    least,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from touchline.functions.binding import let
from touchline.llm.corpus import read_corpus, limit_arrow_batch_size
from touchline.llm.html_blocks import CONTENT, FURNITURE, UNMARKED, text_blocks

# The most common function words in English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """a about after all also an and any are as at be been but by can could do for from had has have
    he her his how i if in into is it its more no not of on one or our out she so some than that the
    their them then there these they this to up was we were what when which who will with would you

    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur

    à au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ou par pas
    plus pour que qui sa se ses son sont sur un une vous

    al como con del el esta este las lo los más o para pero por su sus una y

    che da della di è e gli non per sono com dos em não os um uma dat een het met niet op te van
    voor zijn""".split()
)

_BAD, _SHORT, _FAIR, _GOOD = range(4)
_BLOCKS = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_share": pa.float64(),
            "tag": pa.string(),
            "parent": pa.int64(),
            "standing": pa.int32(),
            "region": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the context-free first pass; lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    fair_stop_share: float = 0.12
    good_stop_share: float = 0.2
    most_link_share: float = 0.5


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with `text`: the content blocks in page order, joined by newlines.

    Only blocks explicitly marked up as a menu, header, footer, sidebar, notice, ad, form or comment
    are dropped outright. Other markup hints just adjust the rules. Inside a marked-up article the
    length threshold is lower, and a low stop word density leaves a block unresolved instead of bad,
    so tables and code next to prose are kept. Possible boilerplate, such as a teaser, is kept if it
    contains prose but gets little support from its neighbours. If the stop words do not cover the
    page's language, only length and link density are used.

    Null or empty HTML and pages without main text give an empty string. Pages are never truncated,
    and malformed markup never raises. Duplicate rows are preserved, and empty input gives empty
    output. All other columns pass through, except an existing `text`, which is overwritten.
    """

    @arrow_udf(from_arrow_type(_BLOCKS))
    def parse_blocks(batch: pa.Array) -> pa.Array:
        sources = (
            str(page.as_buffer(), "utf-8", "replace") for page in batch.fill_null("")
        )
        return pa.array(map(text_blocks, sources), _BLOCKS, size=len(batch))

    limit_arrow_batch_size(pages.sparkSession)
    blocks = let(
        parse_blocks("html"), lambda parsed: _add_block_features(parsed, rules)
    )
    classified = let(
        blocks, lambda featurized: _classify_context_free(featurized, rules)
    )
    resolved = let(let(classified, _classify_medium_blocks), _classify_short_blocks)
    text = array_join(F.filter(resolved, _is_good)["text"], "\n")
    return pages.withColumn("text", text).drop("html")


def _is_good(block: Column) -> Column:
    return block["label"] == _GOOD


def _is_heading(block: Column) -> Column:
    return block["tag"].isin("h1", "h2", "h3", "h4", "h5", "h6")


def _is_boilerplate(block: Column, rules: BlockRules) -> Column:
    return (block["standing"] == FURNITURE) | (
        block["link_share"] > rules.most_link_share
    )


def _add_block_features(blocks: Column, rules: BlockRules) -> Column:
    """Add `n_chars` to every block, and `stop_share` to those that could be prose."""

    def stop_word_density(words: Column) -> Column:
        return size(F.filter(words, lambda word: word.isin(*rules.stop_words))) / size(
            words
        )

    def add_features(block: Column) -> Column:
        density = let(split(lower(block.text), " "), stop_word_density)
        may_be_prose = (length(block.text) >= rules.short_length) & ~_is_boilerplate(
            block, rules
        )
        with_length = block.withField("n_chars", length(block.text))
        return with_length.withField("stop_share", when(may_be_prose, density))

    return transform(blocks, add_features)


def _classify_context_free(blocks: Column, rules: BlockRules) -> Column:
    """Run the first pass, using stop words only if the page's prose averages `fair_stop_share`."""

    def add_weighted_excess(acc: Column, block: Column) -> Column:
        return acc + zeroifnull(
            block.n_chars * (block.stop_share - rules.fair_stop_share)
        )

    def classify(block: Column, use_stop_words: Column) -> Column:
        in_content = block.standing == CONTENT
        is_long = block.n_chars >= rules.long_length
        density = when(use_stop_words, block.stop_share).otherwise(1.0)
        label = (
            when(in_content & (block.tag == "h1"), _GOOD)
            .when(_is_boilerplate(block, rules), _BAD)
            .when(block.stop_share.isNull(), _SHORT)
            .when((density >= rules.good_stop_share) & (in_content | is_long), _GOOD)
            .when((density >= rules.fair_stop_share) | in_content, _FAIR)
            .otherwise(_BAD)
        )
        return block.withField("label", label)

    use_stop_words = aggregate(blocks, lit(0.0), add_weighted_excess) >= 0
    return let(
        use_stop_words,
        lambda flag: transform(blocks, lambda block: classify(block, flag)),
    )


def _is_supporting_neighbour(other: Column, block: Column) -> Column:
    """Check that a neighbour is good and, if `block` may be boilerplate, in the same region."""
    return _is_good(other) & (
        (block.standing >= UNMARKED) | (other.region == block.region)
    )


def _classify_medium_blocks(blocks: Column) -> Column:
    """Keep medium-length prose if it has a good neighbour or the page has no better content.

    Short non-heading blocks in a marked-up article are resolved in the same step: they are kept if
    any block in that article is good.
    """

    def is_unresolved(block: Column) -> Column:
        in_article = (
            (block.label == _SHORT) & (block.standing == CONTENT) & ~_is_heading(block)
        )
        return (block.label == _FAIR) | in_article

    def resolve(stats: Column) -> Column:
        def should_keep(block: Column, before: Column, after: Column) -> Column:
            supported = _is_supporting_neighbour(
                before, block
            ) | _is_supporting_neighbour(after, block)
            return (
                (_is_good(before) & _is_good(after))
                | (supported & (block.label == _FAIR))
                | (
                    (block.standing == CONTENT)
                    & array_contains(stats.proven, block.region)
                )
                | (
                    ~stats.has_prose
                    & (block.standing >= least(stats.best, lit(UNMARKED)))
                )
            )

        return _classify_from_neighbours(blocks, is_unresolved, should_keep)

    page_stats = struct(
        array_distinct(F.filter(blocks, _is_good)["region"]).alias("proven"),
        exists(blocks, lambda block: _is_good(block) & ~_is_heading(block)).alias(
            "has_prose"
        ),
        array_max(F.filter(blocks, is_unresolved)["standing"]).alias("best"),
    )
    return let(page_stats, resolve)


def _classify_short_blocks(blocks: Column) -> Column:
    """Keep short blocks with two good neighbours, or one that is a good sibling paragraph.

    Headings only need a good neighbour after them.
    """

    def should_keep(block: Column, before: Column, after: Column) -> Column:
        def is_good_sibling(other: Column) -> Column:
            is_sibling = (
                (other.parent == block.parent) & (other.tag == "p") & (block.tag == "p")
            )
            return _is_supporting_neighbour(other, block) & is_sibling

        prev_good = _is_supporting_neighbour(before, block)
        next_good = _is_supporting_neighbour(after, block)
        supported = (
            (prev_good & next_good) | is_good_sibling(before) | is_good_sibling(after)
        )
        return when(_is_heading(block), next_good).otherwise(supported)

    return _classify_from_neighbours(
        blocks, lambda block: block.label == _SHORT, should_keep
    )


def _classify_from_neighbours(
    blocks: Column,
    is_unresolved: Callable[[Column], Column],
    should_keep: Callable[[Column, Column, Column], Column],
) -> Column:
    """Classify each run of unresolved blocks from the resolved blocks on either side of it.

    The start and end of the page count as bad neighbours.
    """
    field_types = {"label": "int", "tag": "string", "parent": "long", "region": "long"}

    def to_boundary(block: Column, pos: Column) -> Column:
        return struct(
            (pos + 1).alias("place"), *(block[name].alias(name) for name in field_types)
        )

    def make_sentinel(pos: Column) -> Column:
        bad_fields = (
            lit(_BAD).cast(dtype).alias(name) for name, dtype in field_types.items()
        )
        return array(struct(pos.alias("place"), *bad_fields))

    def resolve_run(before: Column, after: Column) -> Column:
        def resolve_block(block: Column) -> Column:
            context_label = when(should_keep(block, before, after), _GOOD).otherwise(
                _BAD
            )
            label = when(is_unresolved(block), context_label).otherwise(block.label)
            return block.withField("label", label)

        return transform(
            F.slice(blocks, before.place + 1, after.place - before.place), resolve_block
        )

    def resolve_runs(boundaries: Column) -> Column:
        left_bounds = concat(make_sentinel(lit(0)), boundaries)
        right_bounds = concat(boundaries, make_sentinel(size(blocks)))
        return flatten(zip_with(left_bounds, right_bounds, resolve_run))

    boundary_candidates = transform(blocks, to_boundary)
    return let(
        F.filter(boundary_candidates, lambda x: x.label.isin(_BAD, _GOOD)), resolve_runs
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every stored web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))
