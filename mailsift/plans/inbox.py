"""Batch jobs for training the classifier and scoring incoming email."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.adaptation import train_nightly_models, self_train
from mailsift.operators.changes import deduplicate_by_key
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.vectors import build_hashings, signed, to_vectors
from mailsift.operators.verdicts import with_verdicts
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.models import (
    ModelSettings,
    load_model,
    load_settings,
    train_and_save,
)
from mailsift.sources.tables import STOP_FILE, WIDE_STOP_FILE, MailData
from mailsift.sources.versions import publish

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def train_model(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Train on the full corpus, save the model with its settings, and return the class sizes."""
    data = MailData(spark, data_dir, stop_file)
    settings = ModelSettings(data.stop_list, build_hashings(mode, [width]))
    return train_and_save(
        data.documents(), f"{resolve_output_dir(spark, output)}/model", settings
    ).classes


def score_inbox(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Score incoming email and write it partitioned by verdict: spam, ham or unscored.

    Loads the model and its stop words from ``model_path``; ``width`` selects the model if several are saved there.
    If no path is given, first trains and saves a signed model on the full corpus using ``stop_file``.
    """
    output_dir = resolve_output_dir(spark, output)
    if model_path is None:
        train_model(
            spark, data_dir, width=width, stop_file=stop_file, output=output_dir
        )
    messages = deduplicate_by_key(
        MailData(spark, data_dir).table("inbox_mail"), "message_id"
    )
    scored_df = _score_with_saved_model(
        messages, model_path or f"{output_dir}/model", width, keep_text=True
    )
    return publish(scored_df, f"{output_dir}/sorted_mail", ["verdict"]).select(
        "message_id", "verdict", "margin"
    )


def preview_model_switch(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
    candidate_mode: str = "unsigned",
    candidate_width: int = 3000,
    candidate_stop_file: str | None = WIDE_STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Train and save the current and candidate models, and return the incoming emails whose verdicts differ.

    Each model is reloaded and applied with its own saved settings, exactly as in ``score_inbox``.
    """
    output_dir = resolve_output_dir(spark, output)
    messages = deduplicate_by_key(
        MailData(spark, data_dir).table("inbox_mail").select("message_id", "contents"),
        "message_id",
    )

    def train_and_predict(
        model_name: str, mode: str, width: int, stop_file: str | None
    ) -> DataFrame:
        train_model(
            spark,
            data_dir,
            mode=mode,
            width=width,
            stop_file=stop_file,
            output=f"{output_dir}/{model_name}",
        )
        scored_df = _score_with_saved_model(
            messages, f"{output_dir}/{model_name}/model", width
        )
        return scored_df.selectExpr(
            "message_id",
            f"verdict AS {model_name}_verdict",
            f"margin AS {model_name}_margin",
        )

    current_df = train_and_predict("current", mode, width, stop_file)
    candidate_df = train_and_predict(
        "candidate", candidate_mode, candidate_width, candidate_stop_file
    )
    return current_df.join(candidate_df.hint("merge"), "message_id").filter(
        "current_verdict != candidate_verdict"
    )


def retrain_with_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Score each day's email with a model trained on the corpus plus user reports from before that day."""
    data = MailData(spark, data_dir, stop_file)
    message_vectors = materialize(_build_message_vectors(data, width))
    models = train_nightly_models(
        to_vectors(data.documents(), signed(width)),
        message_vectors,
        data.table("user_reports"),
    )
    return models.score(message_vectors).select(
        "message_id", "day", "margin", "prediction"
    )


def self_training(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 5,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Adapt the classifier to new spam by self-training on its predictions for incoming email, then score that email."""
    data = MailData(spark, data_dir, stop_file)
    message_vectors = materialize(_build_message_vectors(data, width))
    model = self_train(
        to_vectors(data.documents(), signed(width)), message_vectors, passes
    )
    return model.score(message_vectors).select("message_id", "margin", "prediction")


def approx_margin_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute approximate daily margin percentiles for incoming email to monitor drift."""
    data = MailData(spark, data_dir, stop_file)
    model = NaiveBayes.train(to_vectors(data.documents(), signed(width)))
    margins = model.score(_build_message_vectors(data, width))
    estimates = F.percentile_approx(
        "margin", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        margins.filter("margin IS NOT NULL")
        .groupBy("day")
        .agg(
            F.count("*").alias("n"),
            F.arrays_zip(F.lit(list(percents)), estimates).alias("quantiles"),
        )
        .selectExpr("day", "n", "inline(quantiles) AS (percent, estimate)")
        .select("day", "percent", "n", "estimate")
    )


def _score_with_saved_model(
    messages: DataFrame, model_path: str, width: int, keep_text: bool = False
) -> DataFrame:
    """Score messages with a saved model and its settings. ``width`` selects the model if several are saved."""
    settings = load_settings(messages.sparkSession, model_path)
    model = load_model(
        messages.sparkSession,
        model_path,
        width=width if len(settings.hashings or ()) > 1 else None,
    )
    return with_verdicts(messages, model, settings.stop_list, keep_text)


def _build_message_vectors(data: MailData, width: int) -> DataFrame:
    """Build one vector per message that has terms, deduplicating after hashing to reduce shuffle size."""
    return deduplicate_by_key(to_vectors(data.messages(), signed(width)), "message_id")
