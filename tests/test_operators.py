import random
from dataclasses import replace

from pyspark.sql.functions import count
from tests.brute_force.study import edit_distance
from tests.support import (
    assert_rows_equal,
    make_df,
    make_html_table,
    collect_sorted_rows,
)
from touchline.operators import grids
from touchline.operators.components import connected_components
from touchline.operators.extract import extract_tables, parse_pages, with_grids
from touchline.operators.locate import TableSpec, locate_tables
from touchline.operators.near_match import find_fuzzy_matches
from touchline.operators.newest import keep_latest_per_key, keep_earliest_per_key
from touchline.operators.numbering import with_row_offsets, add_row_numbers
from touchline.operators.word_match import find_word_matches
from touchline.session import temporary_settings


def test_spec_options_control_table_selection_and_column_names(spark):
    malformed_table = make_html_table(["Pos", "Age"], "12").replace(
        "<td>", "<td colspan=x>"
    )
    multi_header_table = make_html_table(["Pos", "Age"]).replace(
        "<thead>", "<thead><tr><th><th>Now"
    )
    html = malformed_table + make_html_table(["Poss"]) + multi_header_table
    parsed_df = parse_pages(make_df(spark, "html string", [(html,)]))
    plain = TableSpec("plain", "absent", ["Pos", "Age"])
    strict = replace(plain, dataset="strict", match_all=True, drop_placeholders=True)
    lenient = replace(plain, dataset="lenient", salvage=True)
    assert_rows_equal(
        locate_tables(parsed_df, plain, strict, lenient).select(
            "dataset", "table_pos", "names"
        ),
        [
            ("plain", 1, ["Poss"]),
            ("strict", 2, ["Pos", "Now_Age"]),
            ("lenient", 0, ["Pos", "Age"]),
        ],
    )


def test_extraction_tolerates_undecodable_bytes_and_entities(spark):
    # Synthetic input, deliberately corrupted.
    html = "concat('<table><td>a', string(X'FF'), '<td>&#', repeat('9', 5000), ';') AS html"
    tables = with_grids(extract_tables(spark.range(1).selectExpr(html)))
    assert tables.first().rows == [["a\ufffd", "\ufffd"]]


def test_latest_and_earliest_per_key_keep_whole_rows_including_nulls(spark):
    versions = [(1, 5, 1, "a"), (1, 5, 2, None), (1, 4, 3, "c")]
    df = make_df(spark, "k int, at int, id int, v string", versions)
    assert_rows_equal(
        keep_latest_per_key(df, ["k"], ["at", "id"], count("*")), [(1, 3, 5, 2, None)]
    )
    assert_rows_equal(keep_earliest_per_key(df, ["k"], ["at", "id"]), [(1, 4, 3, "c")])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "least(id DIV 1000, 1) AS hot", "-id * id AS within"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(
            df.repartition(7), ["hot", "within"], "n", start=10
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row[2] for row in collect_sorted_rows(numbered_df)] == list(range(10, 5010))


def test_fuzzy_matches_are_exactly_the_pairs_within_edit_distance_two(spark):
    rng = random.Random(2)

    def misspell(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "a", "𝄞"]) + name[pos + rng.randrange(2) :]
            )
        return name

    known_names = {"".join(rng.choices("abł", k=rng.randrange(13))) for _ in range(150)}
    query_names = {misspell(name) for name in sorted(known_names) * 2}
    matches_df = find_fuzzy_matches(
        make_df(spark, "name string", zip(query_names)),
        make_df(spark, "known_name string", zip(known_names)),
    )
    all_pairs = [(q, k, edit_distance(q, k)) for q in query_names for k in known_names]
    expected = [pair for pair in all_pairs if pair[2] <= 2]
    assert_rows_equal(matches_df.distinct(), expected)


def test_misspelt_word_matches_equal_brute_force(spark):
    rng = random.Random(9)

    def misspell(word):
        letters, (i, j) = list(word), rng.sample(range(len(word)), 2)
        if rng.random() < 0.5:
            letters[i], letters[j] = letters[j], letters[i]
        else:
            letters[i], letters[j] = rng.choices(["", "e", "ev", word[i]], k=2)
        return "".join(letters)

    def is_match(word, candidate):
        distance = edit_distance(word, candidate)
        max_length = max(len(word), len(candidate))
        is_typo = distance <= 2 and (
            4 * distance <= max_length or sorted(word) == sorted(candidate)
        )
        return is_typo or candidate.startswith(word)

    known_words = {
        "".join(rng.choices("evrton", k=rng.randrange(3, 16))) for _ in range(90)
    }
    known_words.add("everton")
    query_words = {"evorten", *map(misspell, sorted(known_words) * 2)}
    columns = [("words", query_words), ("known_words", known_words)]
    inputs = (
        make_df(spark, f"{name} array<string>", [([w],) for w in words])
        for name, words in columns
    )
    expected = [([q], [k]) for q in query_words for k in known_words if is_match(q, k)]
    assert_rows_equal(
        find_word_matches(*inputs).select("words", "known_words"), expected
    )


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "node int, other int", edges)), expected
    )


def test_disambiguates_names_that_differ_only_in_case():
    names = ["Team", "team", "Team.1", "TEAM"]
    assert grids.disambiguate_names(names) == ["Team.2", "team", "Team.1", "TEAM.3"]
    assert grids.disambiguate_names(["notes"], in_use=["Notes"]) == ["notes.1"]


def test_row_offsets_accumulate_across_partitions_and_reset_per_key(spark):
    counts_df = spark.range(300).selectExpr("id", "id % 2 AS key", "id % 7 AS n_rows")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        offsets_df = with_row_offsets(counts_df, "id", within=["key"]).select(
            "id", "first_row"
        )
    assert_rows_equal(
        offsets_df, [(n, sum(m % 7 for m in range(n % 2, n, 2))) for n in range(300)]
    )
