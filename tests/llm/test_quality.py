import pytest
from pyspark.sql import functions as F

from mailsift.llm import quality
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    awkward,
    make_df,
    get_executed_plan,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(1, 120)

# Each text is deliberately corrupted so that it fails only the corresponding rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(1, 40, line_words=40)] * 2),
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", " 1234 "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghijklmnop "),
    "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n- "),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "...\n"),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nmenu\n"),
    "too_long": generate_text(1, 100_001),
}


def test_quality_metrics_match_brute_force(spark):
    rows = [
        *awkward(),
        (1, "a a a"),
        (2, "a a a a"),
        (3, "a b c x a b c"),
        (4, generate_text(0, 60_000)),
    ]
    metrics_df = quality.compute_quality_metrics(make_df(spark, rows))
    result = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        result, [(doc_id, *brute_force.measurements(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_a_distinct_failure_bit(spark):
    rows = [(0, CLEAN_TEXT), (0, generate_text(1, 50)), (1, None)]
    rows += [
        (1 << bit, FAILING_TEXT_BY_RULE[rule]) for bit, rule in enumerate(quality.RULES)
    ]
    assert_same_rows(
        quality.compute_quality_metrics(make_df(spark, rows)).select(
            "doc_id", "failures"
        ),
        [(mask, mask) for mask, _ in rows],
    )


@pytest.mark.parametrize(("policy", "kept"), [(1, [0, 1, 2]), (2, [0, 2]), (3, [0])])
def test_filter_by_policy_returns_passing_rows_unchanged(spark, policy, kept):
    rows = (
        list(
            enumerate(
                [
                    CLEAN_TEXT,
                    FAILING_TEXT_BY_RULE["shouting"],
                    FAILING_TEXT_BY_RULE["bullet_lines"],
                    None,
                    "",
                ]
            )
        )
        * 2
    )
    docs = with_conflicting_columns(make_df(spark, rows)).withColumn(
        "failures", F.lit(7)
    )
    expected = [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS), 7)
        for row in rows
        if row[0] in kept
    ]
    assert_same_rows(quality.filter_by_policy(docs, policy), expected)


def test_ablations_report_impact_of_each_rule(spark):
    rows = [(0, 10), (0, 20), (0b1, 5), (0b101, 7), (0b100, 90), (0b1101, 3)]
    metrics_df = make_df(spark, rows, "failures long, n_words long")
    ablations = {
        (row.policy, row.rule): row[2:]
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations[1, "too_short"] == (True, 3, 3, 3, 15, 0, 0b1100)
    assert ablations[1, "symbols"] == (False, 3, 3, 1, 90, 0, 0b1001)
    assert ablations[2, "too_short"] == (True, 2, 3, 1, 5, 0, 0b1100)
    assert ablations[2, "shouting"] == (True, 2, 1, 0, 0, 0b101, 0b101)


def test_empty_table_and_unknown_policy(spark):
    metrics_df = quality.compute_quality_metrics(
        make_df(spark, []).withColumn("N_WORDS", F.lit("mine"))
    )
    assert [name.lower() for name in metrics_df.columns].count("n_words") == 1
    assert (
        metrics_df.collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="policy"):
        quality.passes_policy(99)


def test_filter_evaluates_each_text_once_without_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        quality.filter_by_policy(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("array_distinct") == 1
    assert "Exchange" not in plan and "Python" not in plan
