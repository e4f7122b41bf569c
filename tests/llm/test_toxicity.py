import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm.toxicity import TrainingConfig, fit, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

# Synthetic placeholders for insults.
INSULTS = ("grobnik", "snarfle", "wuzzock", "dribbet", "zorgling")


def text(seed, is_toxic):
    rng = random.Random(seed)
    return " ".join(
        [
            generate_text(seed, 80),
            *rng.sample(INSULTS, 2 * is_toxic),
            generate_text(-seed, 20),
        ]
    )


def corpus(seeds):
    return [(seed, text(seed, seed % 5 == 0)) for seed in seeds]


def train_toxicity_model(spark, config=TrainingConfig()):
    """Train on positive-unlabelled data in which only a third of the toxic texts are labelled."""
    toxic_df = make_df(spark, corpus(range(0, 900, 15)))
    return fit(
        toxic_df,
        with_conflicting_columns(make_df(spark, [*corpus(range(900)), (None, None)])),
        0.2,
        config,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(spark)


def assert_separates_classes(spark, model):
    rows = corpus(range(1000, 1300))
    actual_df = with_toxicity(make_df(spark, rows), model).selectExpr(
        "doc_id", "score >= 0.7", "score <= 0.3"
    )
    assert_same_rows(
        actual_df, [(seed, seed % 5 == 0, seed % 5 != 0) for seed, _ in rows]
    )


def test_separates_held_out_texts_without_negative_labels(spark, model):
    assert_separates_classes(spark, model)


def test_separates_classes_with_capped_sample_and_vocabulary(spark):
    capped_model = train_toxicity_model(
        spark, TrainingConfig(max_toxic=50, max_unlabelled=400, max_terms=25)
    )
    assert len(capped_model.terms) <= 25
    assert_separates_classes(spark, capped_model)


def test_estimated_negative_risk_stays_zero_when_model_can_overfit(spark):
    toxic_df = make_df(spark, corpus(range(2000, 2100, 5)))
    unlabelled_df = make_df(spark, corpus(range(100)))
    high_capacity_model = fit(
        toxic_df,
        unlabelled_df,
        0.2,
        TrainingConfig(min_lift=1, min_evidence=0, dropout=0),
    )
    scored_dfs = (
        with_toxicity(df, high_capacity_model) for df in (toxic_df, unlabelled_df)
    )
    toxic_mean, unlabelled_mean = (
        df.select(F.avg("score")).first()[0] for df in scored_dfs
    )
    assert len(high_capacity_model.terms) > 1000 and toxic_mean > 0.9
    assert unlabelled_mean - 0.2 * toxic_mean == pytest.approx(0, abs=0.02)


def test_edge_case_texts_are_not_flagged_and_long_text_is_not_truncated(spark, model):
    rows = [
        *((None, edge_case) for edge_case in EDGE_CASE_TEXTS * 2),
        (1, "filler " * 700_000 + "GROBNIKS, Snarfled!"),
    ]
    scored_df = with_toxicity(
        make_df(spark, rows).withColumn("score", F.lit("old")), model
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score >= 0.7"),
        [(doc_id, doc_id == 1) for doc_id, _ in rows],
    )


def test_training_is_deterministic(spark, model, tiny_broadcasts):
    retrained_model = train_toxicity_model(spark)
    assert retrained_model.terms == model.terms and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_scores_equal_prior_without_training_signal(spark):
    empty_df = make_df(spark, [])
    docs_df = make_df(spark, [(1, "grobnik"), (2, None)])
    for model in (fit(empty_df, docs_df, 0.25), fit(docs_df, docs_df, 0.25)):
        assert [
            row.score for row in with_toxicity(docs_df, model).collect()
        ] == pytest.approx([0.25, 0.25])
    assert with_toxicity(empty_df, fit(empty_df, empty_df, 0)).collect() == []
