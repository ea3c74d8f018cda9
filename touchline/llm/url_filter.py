"""URL filtering with hand-written site rules, falling back to mined rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from touchline.llm.corpus import create_literal_df, read_corpus
from touchline.llm.url_rules import (
    join_rules,
    match_rules,
    mine_rules,
    url_host,
    url_path,
    url_tokens,
)
from touchline.operators.joins import lookup_join

SITE_RULE_COLUMNS = "verdict string, host string, path string"
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Pages whose host name contains one of these words are labelled as blocked.
SEED_WORDS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")

# The host and its parent domains, limited to the maximum number of labels in any rule's host.
_DOMAINS = """transform(
    sequence(1, least(size(labels), {depth})), n -> array_join(slice(labels, -n, n), '.')
)"""


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule`, `confidence` and `verdict` to rows with a `url`.

    A site rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins; ties go to the longer host, then to `block`.
    If no site rule matches, a URL is blocked if any rule from `mine_rules` matches, and the one
    with the highest confidence is reported. Both rule tables are joined, so either may be large.

    A null URL, or one without ://, has an empty host and path and is allowed. URLs are never
    truncated, and site rules containing a null are skipped. Duplicate rows are preserved, and empty
    input gives empty output. Other columns pass through unless a new column has the same name.
    """
    url = col("url")
    urls = pages.select("url")
    best_mined_rule = F.max(struct("confidence", "support", "tokens")).alias("mined")
    mined_matches = match_rules(urls.withColumn("words", url_tokens(url)), mined_rules)
    best_matches = (
        _match_site_rules(urls, site_rules)
        .unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("site").alias("site"), best_mined_rule)
    )
    mined_verdict = when(col("mined.tokens").isNotNull(), "block").otherwise("allow")
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col("site.rule"),
        "mined_rule": array_join("mined.tokens", " "),
        "confidence": col("mined.confidence"),
        "verdict": coalesce("site.verdict", mined_verdict),
    }
    rows = pages.drop(*new_columns).select(struct("*").alias("row"), "url")
    aliased_columns = [column.alias(name) for name, column in new_columns.items()]
    return lookup_join(rows, best_matches, ["url"]).select("row.*", *aliased_columns)


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return a row per `url` and matching rule, with a `site` struct that sorts the best last."""
    rules = site_rules.select("verdict", "host", "path").dropna()
    rules = rules.selectExpr(
        "host AS domain",
        "path AS prefix",
        "struct(len(host || path), len(host), verdict = 'block', host || path AS rule, verdict)"
        " AS site",
    )
    depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_labels = urls.withColumn("labels", split(url_host(col("url")), r"\."))
    probes = host_labels.select(
        "url", explode(expr(_DOMAINS.format(depth=depth))).alias("domain")
    )
    host_matches = join_rules(probes, rules, "domain")
    return host_matches.where(url_path(col("url")).startswith(col("prefix"))).select(
        "url", "site"
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url` and `blocked` for the pages whose label can be determined.

    A page whose path ends in the id of a labelled document is blocked if the document is toxic or
    low quality. A page with one of the `SEED_WORDS` in its host is always blocked.

    If a document has several labels, one negative label is enough to block it. Null URLs and labels
    left undetermined by nulls produce no row. Duplicate pages are preserved, empty input gives
    empty output, and extra columns are ignored.
    """
    url = col("url")
    doc_id = regexp_extract(url_path(url), r"/([0-9]+)(?:\.html|/)?\z", 1).try_cast(
        "long"
    )
    has_seed_word = arrays_overlap(
        url_tokens(url), lit([f"host:{word}" for word in SEED_WORDS])
    )
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(toxic = 1 OR quality = 0) AS unwanted")
    )
    joined = lookup_join(
        pages.select("url", doc_id.alias("doc_id")), doc_labels, ["doc_id"]
    )
    return joined.select(
        "url", (has_seed_word | col("unwanted")).alias("blocked")
    ).dropna()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each stored web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(label_urls(pages, read_corpus(spark, data_dir, "labels")))
    verdicts = classify_urls(
        pages, create_literal_df(spark, SITE_RULES, SITE_RULE_COLUMNS), mined_rules
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
