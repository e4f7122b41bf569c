"""Classify unlabelled email as spam or ham."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.terms import StopList, with_terms
from mailsift.operators.vectors import HASHING_COLUMNS, to_examples


def with_verdicts(
    mails: DataFrame, model: NaiveBayes, stop_list: StopList, keep_text: bool = False
) -> DataFrame:
    """Score each email with a single model, adding ``verdict`` and ``margin`` columns.

    The verdict is ``spam`` or ``ham``, or ``unscored`` if the email has no terms or the model is empty.
    """
    if len(model.hashings or ()) > 1:
        raise ValueError(
            f"a verdict needs a single model, got one for each of {model.hashings}"
        )
    documents = with_terms(mails, stop_list).selectExpr(
        "*", "size(terms) > 0 AS _has_terms"
    )
    if not keep_text:
        documents = documents.drop("contents")
    if model.hashings == []:
        scored = documents.selectExpr(
            "* EXCEPT (terms)", "double(NULL) AS margin", "int(NULL) AS prediction"
        )
    else:
        examples = to_examples(documents, model.hashings)
        passthrough_cols = ["contents"] if keep_text else []
        scored = model.score(examples, keep_unscored=True, carry=passthrough_cols).drop(
            *HASHING_COLUMNS
        )
    return scored.selectExpr(
        "* EXCEPT (_has_terms, margin, prediction)",
        "CASE IF(_has_terms, prediction, NULL) WHEN 1 THEN 'spam' WHEN 0 THEN 'ham' ELSE 'unscored' END AS verdict",
        "IF(_has_terms, margin, NULL) AS margin",
    )
