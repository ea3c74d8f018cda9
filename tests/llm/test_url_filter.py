"""Test URL filtering. All URLs and labels in this module are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    lower_ascii,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan
from touchline.llm import url_rules
from touchline.llm.url_filter import (
    SITE_RULE_COLUMNS,
    SITE_RULES,
    classify_urls,
    label_urls,
    url_verdicts,
)
from touchline.llm.url_rules import mine_rules
from touchline.session import temporary_settings

LABELLED_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "tokens array<string>, anchor string, support double, confidence double"


def test_mined_rules_are_minimal_frequent_itemsets_meeting_min_confidence(spark):
    rng = random.Random(13)
    rows = []
    match_counts = Counter()
    blocked_counts = Counter()
    for page_id in range(1500):
        words = sorted(rng.sample("free win cash news blog shop wiki docs".split(), 4))
        is_spam = {"free", "win"} <= set(words) or {"cash", "shop", "blog"} <= set(
            words
        )
        rows.append(
            (f"x:///{'-'.join(words)}/{page_id}", is_spam ^ (rng.random() < 0.03))
        )
        for tokens in (
            itemset for size in range(1, 5) for itemset in combinations(words, size)
        ):
            match_counts[tokens] += 1
            blocked_counts[tokens] += rows[-1][1]
    candidates = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 30 and count / match_counts[itemset] >= 0.9
    ]
    expected = [
        (
            [f"path:{word}" for word in itemset],
            blocked_counts[itemset] / 1500,
            blocked_counts[itemset] / match_counts[itemset],
        )
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert len(expected) == 2
    edge_cases = [(None, True), ("x:///free", None), *rows[:5]]
    labelled_df = add_conflicting_columns(
        table(spark, LABELLED_SCHEMA, rows + edge_cases), "words token items"
    )
    assert_rows_equal(
        mine_rules(labelled_df, min_support=0.02).drop("anchor"), expected
    )


def test_mining_avoids_itemset_explosion_on_long_urls_and_handles_empty_input(spark):
    path = "/".join(first + second for first in "abcdef" for second in "abcdefghij")
    labelled_df = table(
        spark, LABELLED_SCHEMA, [(f"x://h/{path}/{n}", True) for n in range(50)]
    )
    all_tokens = ["host:h", *(f"path:{word}" for word in path.split("/"))]
    rules = mine_rules(labelled_df).collect()
    assert sorted(rule.tokens for rule in rules) == [[token] for token in all_tokens]
    assert mine_rules(labelled_df.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [2**25, -1])
def test_site_rules_take_precedence_and_use_longest_match(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_rules, "_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?u=x://y/", "example.net", "", None, "allow"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("http://free.org/fr/win", "free.org", "/fr/win", "org/fr/", "allow"),
        ("http://free.org/Win", "free.org", "/Win", None, "block"),
        ("http://win.org/free", "win.org", "/free", None, "allow"),
        ("http://tie.io/", "tie.io", "/", "tie.io/", "block"),
        (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
    ]
    edge_case_rules = [
        ("allow", "tie.io", "/"),
        ("block", "tie.io", "/"),
        ("block", None, "/"),
    ]
    site_rules_df = table(spark, SITE_RULE_COLUMNS, [*SITE_RULES, *edge_case_rules])
    mined_rules_df = table(
        spark, RULES_SCHEMA, [(["host:free", "path:win"], "path:win", 0.1, 0.95)]
    )
    pages_df = add_conflicting_columns(
        table(spark, "url string", cases), "host verdict site row"
    )
    result_df = classify_urls(pages_df, site_rules_df, mined_rules_df)
    assert result_df.columns[:3] == ["url", "site", "row"]
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert classify_urls(
        pages_df.limit(0), site_rules_df.limit(0), mined_rules_df.limit(0)
    ).isEmpty()


def test_skewed_anchor_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(url_rules, "_BROADCAST_BYTES", -1)
    tokens_df = spark.range(6000).selectExpr("id", "array('hot', string(id)) AS words")
    rules_df = table(spark, RULES_SCHEMA, [(["hot"], "hot", 0.1, 1.0)])
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            url_rules.match_rules(tokens_df, rules_df)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == 6000 and max(Counter(partition_ids).values()) < 4000


def test_labels_urls_by_document_id_and_seed_word(spark):
    expected = {
        "x://a/1": True,
        "x://a/2.html": False,
        "x://poker.a/2": True,
        "x://poker.a/": True,
    }
    urls = [*expected, "x://a/1", None, "", "x://a/3", "x://a/4", f"x://a/{'9' * 99}"]
    rows = [(1, 1, 0), (1, 0, None), (2, 1, 0), (3, None, 0), (None, 0, 1)]
    labels_df = add_conflicting_columns(
        table(spark, "doc_id bigint, quality int, toxic int", rows), "url"
    )
    pages_df = add_conflicting_columns(
        table(spark, "url string", zip(urls)), "doc_id blocked unwanted"
    )
    assert_rows_equal(
        label_urls(pages_df, labels_df), [*expected.items(), ("x://a/1", True)]
    )
    assert label_urls(pages_df.limit(0), labels_df.limit(0)).isEmpty()


def test_report_mines_two_token_rule_and_applies_it_to_unlabelled_hosts(
    spark, tmp_path
):
    rng = random.Random(15)
    pages = []
    labels = []
    expected = []
    for page_id in range(1500):
        words = rng.sample("free win news blog shop wiki".split(), 3)
        is_labelled = page_id < 1000
        host = f"{'seen' if is_labelled else 'new'}.{rng.choice(['com', 'org', 'net'])}"
        pages.append((page_id, f"http://{host}/fr/{'-'.join(words)}/{page_id}"))
        is_spam = {"free", "win"} <= set(words)
        labels += [(page_id, int(not is_spam), 0)] * is_labelled
        is_blocked = host.endswith("net") or (is_spam and not host.endswith("org"))
        rule = "path:free path:win" if is_spam else None
        expected.append((page_id, "block" if is_blocked else "allow", rule))
    table(spark, "page_id bigint, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels_df = table(spark, "doc_id bigint, quality int, toxic int", labels)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    report_df = url_verdicts(spark, str(tmp_path))
    assert_rows_equal(report_df.select("page_id", "verdict", "mined_rule"), expected)


def test_report_on_stored_tables_runs_without_python_workers(spark, medium):
    expected = []
    for page_id, url in read_stored_rows(medium, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            domain + prefix
            for _, domain, prefix in SITE_RULES
            if f".{lower_ascii(host)}".endswith(f".{domain}")
            and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                lower_ascii(host),
                path,
                max(matching_rules, key=len, default=None),
            )
        )
    report_df = url_verdicts(spark, medium.folder)
    assert_rows_equal(report_df.select("page_id", "host", "path", "rule"), expected)
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
