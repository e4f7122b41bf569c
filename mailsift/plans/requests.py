"""Validate user-submitted experiment requests and run the valid ones in batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.counts import count_features
from mailsift.operators.folds import index_folds
from mailsift.operators.joins import join_lookup
from mailsift.operators.metrics import OUTCOMES
from mailsift.operators.packed import pack_capacity
from mailsift.operators.validation import build_experiment_models
from mailsift.operators.vectors import (
    HASHING_COLUMNS,
    LEXICON,
    MODES,
    HashingConfig,
    to_vectors_by_choice,
)
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.tables import MailData
from mailsift.sources.versions import publish

_STATUS_EXPR = f"""
    CASE WHEN feature_mode IS NULL OR feature_mode NOT IN {MODES} THEN 'bad_mode'
         WHEN feature_mode != '{LEXICON}' AND zeroifnull(width) < 1 THEN 'bad_width'
         WHEN stop_file IS NOT NULL AND stop_file_exists IS NULL THEN 'bad_stop_file'
         WHEN test_fold IS NULL THEN 'bad_test_index'
         ELSE 'ok'
    END
"""

_CONFUSION_COUNT_EXPRS = {
    f"{stage}_{outcome}": f"count_if(fold {comparison} test_fold AND label = {label} AND prediction = {prediction})"
    for stage, comparison in (("summary", "!="), ("test", "="))
    for outcome, (label, prediction) in OUTCOMES.items()
}


def run_requested_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments_per_pass: int = 16,
    output: str | None = None,
) -> DataFrame:
    """Run valid requests and write their pooled validation and test confusion counts.

    Invalid requests are written separately with a rejection reason. Equivalent requests are deduplicated and run once.
    Each pass over the corpus handles up to ``experiments_per_pass`` distinct experiments.
    """
    data = MailData(spark, data_dir)
    folds = materialize(index_folds(data.folds()))
    requests = materialize(
        validate_requests(data.table("run_requests"), data.table("stop_lines"), folds)
    )
    valid_requests = requests.filter("status = 'ok'")
    last_folds = [row.fold for row in folds.orderBy(F.desc("fold")).take(2)]

    batch_results = [
        create_literal_df(
            spark,
            ", ".join(
                [
                    "experiment string",
                    *(f"{name} bigint" for name in _CONFUSION_COUNT_EXPRS),
                ]
            ),
            [],
        )
    ]
    # Batch very wide models separately: they would force the whole batch onto a slower scoring path.
    for width_filter in (
        f"width <= {pack_capacity(spark)}",
        f"width > {pack_capacity(spark)}",
        "width IS NULL",
    ):
        experiments = (
            valid_requests.filter(width_filter)
            .drop("request_id")
            .distinct()
            .sortWithinPartitions("stop_file")
        )
        for batch in batched(experiments.toLocalIterator(), experiments_per_pass):
            batch_results.append(_run_experiment_batch(data, batch, last_folds))

    output_dir = resolve_output_dir(spark, output)
    results = join_lookup(
        valid_requests, reduce(DataFrame.unionByName, batch_results), ["experiment"]
    )
    results = publish(
        results.select("request_id", "status", *_CONFUSION_COUNT_EXPRS).fillna(0),
        f"{output_dir}/results",
    )
    rejections = publish(
        requests.filter("status != 'ok'").select("request_id", "status"),
        f"{output_dir}/rejections",
    )
    return results.unionByName(rejections, allowMissingColumns=True)


def validate_requests(
    requests: DataFrame, stop_lines: DataFrame, folds: DataFrame
) -> DataFrame:
    """Return each request's ``status``, resolved settings, and an ``experiment`` key derived from those settings."""
    stop_files = stop_lines.selectExpr(
        "stop_file", "true AS stop_file_exists"
    ).distinct()
    test_folds = folds.selectExpr("fold_idx AS test_index", "fold AS test_fold")
    resolved = join_lookup(
        join_lookup(requests.fillna(0, "test_index"), stop_files, ["stop_file"]),
        test_folds,
        ["test_index"],
    )
    return resolved.selectExpr(
        "request_id",
        f"{_STATUS_EXPR} AS status",
        "stop_file",
        "test_fold",
        "feature_mode = 'signed' AS signed",
        f"IF(feature_mode = '{LEXICON}', NULL, width) AS width",
    ).withColumn(
        "experiment", F.expr("to_json(struct(stop_file, test_fold, signed, width))")
    )


def _run_experiment_batch(
    data: MailData, experiments: Sequence[Row], last_folds: Sequence[str]
) -> DataFrame:
    """Return confusion counts for a batch of experiments that all use hashed features or all use exact terms.

    Feature counts are computed once per stop list and hashing config. A join replicates them for each experiment,
    keyed by ``number``, and each experiment's models are built from its copy.
    """
    stop_files = list(dict.fromkeys(config.stop_file for config in experiments))
    is_hashed = experiments[0].width is not None
    configs_df = create_literal_df(
        data.spark,
        "number int, stop_list int, signed boolean, width int",
        [
            (i, stop_files.index(config.stop_file), config.signed, config.width)
            for i, config in enumerate(experiments)
        ],
    )
    join_keys = ["stop_list", *(HASHING_COLUMNS if is_hashed else ())]
    configs_df = F.broadcast(configs_df.select("number", *join_keys))

    def lookup_by_experiment(values: Iterable[str | None]) -> Column:
        return F.lit(list(values)).cast("array<string>")[F.col("number")]

    test_fold = lookup_by_experiment(config.test_fold for config in experiments)
    last_validation_fold = lookup_by_experiment(
        next((f for f in last_folds if f != config.test_fold), None)
        for config in experiments
    )

    examples = data.documents_by_stop_file(stop_files)
    if is_hashed:
        hashings_by_stop_list = [
            [
                HashingConfig(config.width, config.signed)
                for config in experiments
                if config.stop_file == stop_file
            ]
            for stop_file in stop_files
        ]
        examples = to_vectors_by_choice(examples, "stop_list", hashings_by_stop_list)
    examples = materialize(examples)
    counts = materialize(count_features(examples, "stop_list", "fold"))
    predictions = build_experiment_models(
        counts.join(configs_df, join_keys), test_fold, last_validation_fold
    ).score(examples)
    return materialize(
        predictions.withColumn("test_fold", test_fold)
        .groupBy(
            lookup_by_experiment(config.experiment for config in experiments).alias(
                "experiment"
            )
        )
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in _CONFUSION_COUNT_EXPRS.items()
            )
        )
    )
