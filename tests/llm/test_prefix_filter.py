import random
from fractions import Fraction
from itertools import combinations

from tests.llm.support import table
from tests.support import get_executed_plan, collect_sorted_rows
from touchline.llm.prefix_filter import find_candidate_pairs


def test_tiling_skewed_shingles_preserves_all_similar_pairs(spark):
    rng = random.Random(3)
    shingles = [rng.getrandbits(63) for _ in range(30)]
    rows = [
        (node, max(node, 40), sorted(rng.sample(shingles, 24))) for node in range(120)
    ]
    shingles_df = table(
        spark, "node bigint, component bigint, shingles array<bigint>", rows
    )
    similar_pairs = {
        frozenset((node_a, node_b))
        for (node_a, component_a, shingles_a), (
            node_b,
            component_b,
            shingles_b,
        ) in combinations(rows, 2)
        if component_a != component_b
        and 5 * len({*shingles_a} & {*shingles_b})
        >= 4 * len({*shingles_a, *shingles_b})
    }
    tiled_df = find_candidate_pairs(shingles_df, Fraction(4, 5), tile_side=7)
    assert "Broadcast" not in get_executed_plan(tiled_df)
    candidates = collect_sorted_rows(tiled_df)
    assert similar_pairs and similar_pairs <= {
        frozenset(pair[:2]) for pair in candidates
    }
    assert candidates == collect_sorted_rows(
        find_candidate_pairs(shingles_df, Fraction(4, 5), tile_side=len(rows))
    )
