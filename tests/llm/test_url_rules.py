"""Test rule mining on synthetic URLs with more tokens than the FP-growth basket size limit."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from tests.llm.support import table
from touchline.llm.url_rules import mine_rules


def collect_mined_rules(spark, examples, **options):
    rows = [
        (f"x:///{'/'.join(words)}/{n}", is_blocked)
        for n, (words, is_blocked) in enumerate(examples)
    ]
    rules = mine_rules(
        table(spark, "url string, blocked boolean", rows), **options
    ).collect()
    return sorted(
        (tuple(token.removeprefix("path:") for token in rule.tokens), rule.confidence)
        for rule in rules
    )


def brute_force_minimal_rules(examples, min_count=10, min_confidence=0.9):
    match_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in examples:
        itemsets = [
            itemset
            for n in range(len(words))
            for itemset in combinations(sorted(words), n + 1)
        ]
        match_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else ())
    confidences = {
        itemset: n / match_counts[itemset]
        for itemset, n in blocked_counts.items()
        if n >= min_count
    }
    rules = {
        itemset: confidence
        for itemset, confidence in confidences.items()
        if confidence >= min_confidence
    }
    return sorted(
        (rule, confidence)
        for rule, confidence in rules.items()
        if not any(set(other) < set(rule) for other in rules)
    )


@pytest.mark.parametrize("basket_tokens", [2, 9])
def test_mined_rules_match_brute_force_regardless_of_basket_size(spark, basket_tokens):
    rng = random.Random(4)
    paths = [rng.sample("abcdefghi", rng.randrange(3, 8)) for _ in range(160)]
    examples = [(words, {*"abc"} <= {*words} or {*"de"} <= {*words}) for words in paths]
    expected = brute_force_minimal_rules(examples)
    assert {("a", "b", "c"), ("d", "e")} <= dict(expected).keys()
    assert collect_mined_rules(spark, examples, basket_tokens=basket_tokens) == expected


def test_finds_rule_despite_many_higher_confidence_tokens(spark):
    shared_tokens = [first + second for first in "xy" for second in ascii_lowercase]
    examples = [([*shared_tokens, "free", "prize"], True)] * 12 + [
        (shared_tokens, False)
    ] * 2
    examples += [([*shared_tokens, word], False) for word in ("free", "prize")] * 2
    examples += [([word], False) for word in ("free", "prize")] * 30
    assert collect_mined_rules(spark, examples) == [(("free", "prize"), 1.0)]
