import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailsift.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    plan_copies,
    resample_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    assert_same_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"": 3, "B": 1, "a": 2, "blank": 3, "web": 1, "é": 2, None: 3}


def corpus():
    rng = random.Random(0)
    sources = (
        ["web"] * 900 + ["B"] * 120 + ["a"] * 150 + ["é"] * 110 + [""] * 5 + [None] * 30
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (None, "no id", "a"),
        (900, None, "blank"),
        (901, " ", "a"),
        (902, "w " * 30_000, "a"),
    ]


@pytest.fixture(scope="module")
def plan(spark):
    docs = make_df(spark, corpus(), SCHEMA)
    return plan_copies(docs, assign_cyclic_weights(docs, (3, 1, 2))).collect()


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_targets_match_brute_force(plan):
    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len(brute_force.words(text))
    assert len(plan) == len(corpus())
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        brute_force.compute_source_targets(sizes, WEIGHTS)
    )


def test_sampling_rates_follow_exponential_tilt_and_meet_targets(plan):
    for rows in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate / 1.5) / row.size for row in rows if 1e-300 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert len({round(row.rate, 3) for row in plan}) > 50


def test_rounded_copy_counts_meet_targets_within_half_a_document(plan):
    for rows in group_by_source(plan).values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        max_size = max((row.size for row in rows if 1e-6 < row.rate < 2), default=0)
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max_size / 2 + 1e-6
        )
    assert {row.copies for row in plan if row.size == 0} == {0}


def test_resampling_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, tiny_broadcasts
):
    docs = with_conflicting_columns(
        make_df(spark, corpus()[::-1], SCHEMA).repartition(7)
    )
    resampled_df = resample_documents(
        docs, make_df(spark, WEIGHTS.items(), "source string, weight int")
    )
    assert resampled_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert_same_rows(
        resampled_df.select("doc_id", "size"),
        [(row.doc_id, "mine") for row in plan for _ in range(row.copies)],
    )


def test_uniform_rates_with_explicit_sizes_and_missing_source_weight(spark):
    rows = [(doc_id, 10 + doc_id, "abc"[doc_id % 3]) for doc_id in range(30)]
    weights = make_df(
        spark, [("a", 1.0), ("b", 4.0), ("absent", 9.0)], "source string, weight double"
    )
    config = MixConfig(scale=1, max_copies=5, length_power=0)
    plan_df = plan_copies(
        make_df(spark, rows, "doc_id long, n int, source string"),
        weights,
        config,
        F.col("n"),
    )
    assert_same_rows(
        plan_df.select("source", F.round("rate", 3)).distinct(),
        [("a", 0.626), ("b", 2.4), ("c", 0)],
    )


def test_empty_table_and_invalid_scale(spark):
    docs = make_df(spark, [], SCHEMA)
    assert plan_copies(docs, assign_cyclic_weights(docs, (1,))).collect() == []
    with pytest.raises(ValueError, match="scale"):
        MixConfig(scale=3)
