import random

import numpy as np

from mailsift.llm import jaccard
from mailsift.llm.components import connected_components
from mailsift.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from mailsift.llm.shingles import meets_jaccard_threshold, hamming_lower_bound
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    awkward,
    apply_random_edits,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)


def make_overlapping_texts():
    """Generate short texts from a small vocabulary, so that many pairs fall near any similarity threshold."""
    rng = random.Random(0)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 9))))
        for doc_id in range(250)
    ]


def test_groups_match_brute_force_on_edge_cases(spark, tiny_broadcasts):
    words = [f"w{i}" for i in range(120)]
    long_text = generate_text("long", 60_000)
    threshold_rows = [
        (600, " ".join(words[:11])),
        (601, " ".join(words[1:12])),
        (602, " ".join(words[3:14])),
    ]
    transitive_chain = [
        (700 - step, " ".join(words[20 + 4 * step : 60 + 4 * step]))
        for step in range(15)
    ]
    rows = [
        *awkward(),
        *threshold_rows,
        *transitive_chain,
        (800, long_text),
        (801, apply_random_edits(long_text, 0, 900)),
        (802, long_text[:200_000]),
    ]
    groups = JaccardJoin(
        with_conflicting_columns(make_df(spark, rows)),
        SimilarityConfig(chunk_bytes=100_000),
    ).groups()
    assert_same_rows(groups, brute_force.near_duplicate_groups(rows))


def test_finds_all_similar_pairs_with_many_trials_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(jaccard, "BLOCK_COMPONENTS", 4)
    rows = make_overlapping_texts()
    join = JaccardJoin(
        make_df(spark, rows), SimilarityConfig(n_words=1, percent=55, chunk_bytes=500)
    )
    assert_same_rows(join.groups(), brute_force.near_duplicate_groups(rows, 1, 55))

    class_by_doc = dict(join.classes().collect())
    expected_edges = {
        tuple(sorted((class_by_doc[left], class_by_doc[right])))
        for left, right in brute_force.find_similar_pairs(rows, 1, 55)
    }
    assert_same_rows(
        join.links(), [(left, right) for left, right in expected_edges if left != right]
    )


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    compared_pairs = []
    original_verified = JaccardJoin._verified

    def record_comparisons(self, pairs):
        compared_pairs.extend(frozenset(pair) for pair in pairs.collect())
        return original_verified(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", record_comparisons)
    base_text = generate_text(0, 200)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id, doc_id % 3))
        for doc_id in range(900)
    ]
    assert_same_rows(
        JaccardJoin(make_df(spark, rows)).groups().select("component_id"), [(0,)] * 900
    )
    assert len(set(compared_pairs)) == len(compared_pairs) < 2000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    near_duplicates = [
        (5, text),
        (3, text.replace("a", "A")),
        (3, text.replace("a", "A")),
        (None, apply_random_edits(text, 0, 1)),
    ]
    singletons = [(8, "alone"), (9, None), (9, None), (10, " ")]
    result = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, near_duplicates + singletons))
    )
    assert_same_rows(
        result,
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMNS))
            for row in [near_duplicates[1], *singletons]
        ],
    )


def test_empty_table(spark):
    assert JaccardJoin(make_df(spark, [])).groups().collect() == []


def test_suffix_filter_gives_lower_bound_and_verification_is_exact():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(2))
        arrays = [np.array(sorted(tokens), np.uint64) for tokens in (left, right)]
        percent = rng.randint(1, 100)
        assert (
            abs(len(left) - len(right))
            <= hamming_lower_bound(*arrays)
            <= len(left ^ right)
        )
        is_similar = meets_jaccard_threshold(
            arrays[0], len(left), arrays[1], len(right), percent
        )
        assert is_similar == (100 * len(left & right) >= percent * len(left | right))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(600, 900)), (5, 5)]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)]
    components = brute_force.find_connected_components(range(1000), edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )
