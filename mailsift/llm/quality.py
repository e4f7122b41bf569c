"""Rule-based quality filtering using per-document metrics and a failure bitmask.

Scanning the text is the expensive part, so every rule is evaluated once, regardless of the active policy. A policy is
just a mask over the failure bits, so policy changes and rule ablations need only the stored metrics, not the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import let, text_or_empty, with_struct_fields, words

PHRASE_WORDS = 3

# Failure condition for each rule. A rule's bit is its position, so append new rules to keep stored bitmasks valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_shouted > 50 * n_words",
    "few_letters": "100 * n_letterless > 40 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {
    1: ("too_short", "repeated_phrases"),
    2: (
        "too_short",
        "repeated_phrases",
        "symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
    3: (
        "too_short",
        "repeated_phrases",
        "symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
        "bullet_lines",
        "cut_off_lines",
        "repeated_lines",
        "too_long",
    ),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality metrics and a ``failures`` bitmask (one bit per rule), without a shuffle.

    Null or blank text gets 0 for every metric and fails only ``too_short``. Ids are not read, so null ids and
    duplicate rows pass through. Existing columns with the same name as a metric are overwritten.
    """
    return (
        with_struct_fields(docs, _text_metrics(text_or_empty()))
        .withColumn("failures", _failure_bitmask())
        .drop("text")
    )


def passes_policy(policy: int = CURRENT_POLICY) -> Column:
    """Return whether a metrics row passes all of the policy's rules."""
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def policy_mask(policy: int) -> int:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {sorted(POLICIES)}, not {policy!r}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def filter_by_policy(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Return rows that pass the policy, unchanged. Null or empty text always fails; duplicates get the same result."""
    metrics = compute_quality_metrics(docs.select("text", F.struct("*").alias("row")))
    return metrics.filter(passes_policy(policy)).select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[int] = tuple(POLICIES)
) -> DataFrame:
    """Compute each rule's impact under each policy from the metrics alone. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` of them, totalling ``words_decided`` words, fail
    no other rule in the policy: disabling an ``enforced`` rule would restore them, and enabling an unenforced one would
    drop them. ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all and by any of the failing
    documents, respectively.
    """
    failure_counts = metrics.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rule_structs = ", ".join(
        f"struct({policy} AS policy, {policy_mask(policy)}L AS mask, '{rule}' AS rule, {1 << bit}L AS flag)"
        for policy in policies
        for bit, rule in enumerate(RULES)
    )
    fails_rule = "failures & flag != 0"
    is_sole_failure = "failures & (mask | flag) = flag"
    return (
        failure_counts.selectExpr("*", f"inline(array({policy_rule_structs}))")
        .groupBy("policy", "rule", F.expr("mask & flag != 0 AS enforced"))
        .agg(
            F.expr("sum(if(failures & mask = 0, n_docs, 0)) AS n_kept"),
            F.expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failed"),
            F.expr(f"sum(if({is_sole_failure}, n_docs, 0)) AS n_decided"),
            F.expr(f"sum(if({is_sole_failure}, n_words, 0)) AS words_decided"),
            F.expr(
                f"zeroifnull(bit_and(failures & ~flag) FILTER (WHERE {fails_rule})) AS always_with"
            ),
            F.expr(
                f"zeroifnull(bit_or(failures & ~flag) FILTER (WHERE {fails_rule})) AS ever_with"
            ),
        )
    )


def _failure_bitmask() -> Column:
    return F.expr(
        " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(RULES.values())
        )
    )


def _text_metrics(text: Column) -> Column:
    def compute_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_phrases(tokens),
            "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
            "n_letterless": F.size(tokens) - _count_matches(tokens, r"\p{L}"),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matches(lines, r"^\s*[-*•]\s"),
            "n_cut_off_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: compute_metrics(tokens, lines)
        ),
    )


def _count_matches(strings: Column, pattern: str) -> Column:
    return F.size(F.filter(strings, lambda string: string.rlike(pattern)))


def _words_in_repeated_phrases(tokens: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n) in text length."""

    def ngram_at(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(PHRASE_WORDS))
        )
        return F.struct(ngram.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == F.get(sorted_ngrams, i - 1).phrase) | (
                ngram.phrase == F.get(sorted_ngrams, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PHRASE_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - PHRASE_WORDS), ngram_at)
    )
    return F.when(
        F.size(tokens) > PHRASE_WORDS,
        let(let(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
