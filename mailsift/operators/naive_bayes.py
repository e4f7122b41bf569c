"""Two-class multinomial naive Bayes that trains and scores any number of models at once.

With smoothing ``a``, the score of a class with ``n`` of the ``N`` training examples is

    ln((n + a) / (N + C a)) + sum over features of value * ln((s + a) / (T + m a))

where ``C`` is the number of observed classes, ``s`` the class's sum for the feature, ``T`` its total over all features
and ``m`` the vector length. For hashed features ``m`` is the width, and a bucket unseen in training is scored with
``s = 0``. For exact terms ``m`` is the training vocabulary size, and out-of-vocabulary terms are ignored.

The *margin* is the spam score minus the ham score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mailsift.operators.bounded import collect_if_small
from mailsift.operators.counts import (
    merge_counts,
    unpivot_by_label,
    is_hashed,
    get_key_columns,
    training_set_sizes,
    out_of_fold_sizes,
    count_features,
    out_of_fold_counts,
    zero_counts,
)
from mailsift.operators.joins import SkewAwareLookup, join_lookup
from mailsift.operators.packed import PackedModels, in_packs, pack_capacity
from mailsift.operators.vectors import HashingConfig, get_hashings
from mailsift.session import materialize

# Treat margins this close to zero as ties, so that floating-point summation order cannot flip a prediction.
TIE_TOLERANCE = 1e-9

# Compare margins to this many decimal places; further digits depend on summation order.
MARGIN_DECIMALS = 6

# Each pack requires a scan of the vectors, so beyond these limits a single join is cheaper.
MAX_PACKS = 16
MAX_PACKED_MODELS = 100_000

_FEATURE_COLUMNS = ("terms", "features", "counts")


def prior_log_odds_sql(smoothing: float) -> str:
    """Build SQL for the prior log-odds (the margin of an empty vector). Infinite if training saw only one class."""
    return (
        "CASE WHEN ham_docs = 0 THEN double('inf') WHEN spam_docs = 0 THEN double('-inf') "
        f"ELSE ln((spam_docs + {smoothing}D) / (ham_docs + {smoothing}D)) END"
    )


def _base_weight_sql(smoothing: float) -> str:
    """Build SQL for the weight component shared by all features of a model."""
    return f"ln(try_divide(ham_total + n_features * {smoothing}D, spam_total + n_features * {smoothing}D))"


def _extra_weight_sql(smoothing: float) -> str:
    """Build SQL for the feature-specific weight component, which is 0 for a feature with zero counts."""
    return f"ln((spam + {smoothing}D) / (ham + {smoothing}D))"


def with_prediction(scored: DataFrame) -> DataFrame:
    """Round a near-zero ``margin`` to 0 and add ``prediction``. Ties predict ham; one-class models get a null margin."""
    return scored.selectExpr(
        "* EXCEPT (margin)",
        f"CASE WHEN abs(margin) <= {TIE_TOLERANCE} THEN 0D WHEN abs(margin) < double('inf') THEN margin END AS margin",
        f"int(margin > {TIE_TOLERANCE}) AS prediction",
    )


def _check_smoothing(*smoothing_values: float) -> None:
    if not smoothing_values or min(smoothing_values) <= 0:
        raise ValueError(f"smoothing must be positive, got {smoothing_values}")


@dataclass(frozen=True)
class NaiveBayes:
    """A set of naive Bayes models, identified by the key columns that both tables share.

    ``classes`` has one row per model, with its training set sizes. ``features`` has the ``spam`` and ``ham``
    sums of each model's features.
    """

    classes: DataFrame
    features: DataFrame
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        _check_smoothing(self.smoothing)

    @classmethod
    def train(
        cls, examples: DataFrame, *group_cols: str, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Fit one model per hashing config and ``group_cols`` group, in a single pass."""
        return cls.from_counts(
            materialize(count_features(examples, *group_cols)), smoothing
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
        """Build one model per training set in ``counts``. The input is read more than once."""
        classes = training_set_sizes(counts).filter("spam_docs + ham_docs > 0")
        return cls(classes, counts.filter("feature IS NOT NULL"), smoothing)

    @classmethod
    def leaving_each_fold_out(
        cls, counts: DataFrame, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Given counts by ``fold``, build one model per fold, trained on all the other folds.

        Each model keeps only the features that occur in its held-out fold, so it is only valid for scoring that fold.
        """
        classes = out_of_fold_sizes(counts).filter("spam_docs + ham_docs > 0")
        return cls(
            classes, out_of_fold_counts(counts.filter("feature IS NOT NULL")), smoothing
        )

    @property
    def keys(self) -> list[str]:
        return get_key_columns(self.features)

    @cached_property
    def hashings(self) -> list[HashingConfig] | None:
        """The hashing configs to apply to documents before scoring, or None if the models use exact terms."""
        return get_hashings(self.classes) if is_hashed(self.features) else None

    def union(self, other: NaiveBayes) -> NaiveBayes:
        """Combine two sets of models. Model keys must be unique across both."""
        return replace(
            self,
            classes=self.classes.unionByName(other.classes),
            features=self.features.unionByName(other.features),
        )

    def weights(self) -> DataFrame:
        """Return every feature, including unused buckets, with the ``weight`` one occurrence adds to the margin."""
        weight_sql = f"{_extra_weight_sql(self.smoothing)} + {_base_weight_sql(self.smoothing)} AS weight"
        return self._features_with_classes().selectExpr(
            *self.features.columns, weight_sql
        )

    def parameters(self) -> DataFrame:
        """Return the log-probabilities for each model, observed label and feature, including unused buckets."""
        alpha = f"{self.smoothing}D"
        n_classes_sql = "(int(spam_docs > 0) + int(ham_docs > 0))"
        return (
            unpivot_by_label(self._features_with_classes())
            .selectExpr("*", "IF(label = 1, spam_docs, ham_docs) AS n_docs")
            .filter("n_docs > 0")
            .selectExpr(
                *self.keys,
                "label",
                "feature",
                "n_docs",
                f"ln((n_docs + {alpha}) / (spam_docs + ham_docs + {n_classes_sql} * {alpha})) AS log_prior",
                "feature_sum",
                f"ln((feature_sum + {alpha}) / (IF(label = 1, spam_total, ham_total) + n_features * {alpha})) AS log_theta",
            )
        )

    def score(
        self,
        examples: DataFrame,
        keep_unscored: bool = False,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Replace each example's terms or vector with its ``margin`` and ``prediction``.

        Each example is scored by every model that matches on their shared key columns, and the remaining model keys
        are added to the output. The example's other columns, excluding the large passthrough columns in ``carry``, must
        uniquely identify it. Examples with no matching model are dropped, or kept with nulls if ``keep_unscored``.

        Hashed models are scored map-side, without a shuffle, in packs that fit the broadcast budget. Exact-term models
        and models too wide to broadcast are joined to the examples. Streams are scored one micro-batch at a time.
        """
        if self._all_packed is not None:
            return with_prediction(self._all_packed.margins(examples, keep_unscored))
        if self._packs and not keep_unscored:
            return with_prediction(self._margins_by_pack(examples))
        if not carry:
            return with_prediction(
                self._margins_by_join(examples, [self.smoothing], keep_unscored).drop(
                    "smoothing", "matched"
                )
            )
        # The join copies an example's columns onto each of its terms, so drop the large ones and rejoin them afterwards.
        examples = materialize(examples)
        example_key = F.struct(*examples.drop(*carry, *_FEATURE_COLUMNS).columns).alias(
            "_example"
        )
        scored = self.score(examples.drop(*carry), keep_unscored).select(
            "*", example_key
        )
        return (
            scored.hint("shuffle_hash")
            .join(examples.select(example_key, *carry), "_example")
            .drop("_example")
        )

    def score_at(
        self, examples: DataFrame, smoothing_values: Sequence[float]
    ) -> DataFrame:
        """Like :meth:`score`, but return one row per ``smoothing`` value. All values share a single join."""
        _check_smoothing(*smoothing_values)
        return with_prediction(
            self._margins_by_join(examples, smoothing_values, keep_unscored=False).drop(
                "matched"
            )
        )

    def score_with_matches(self, examples: DataFrame) -> DataFrame:
        """Like :meth:`score`, but add ``matched``: the sum of the example's values for features in the model."""
        return with_prediction(
            self._margins_by_join(examples, [self.smoothing], keep_unscored=False).drop(
                "smoothing"
            )
        )

    def _features_with_classes(self) -> DataFrame:
        features = self.features
        if is_hashed(features):
            features = merge_counts(
                features, zero_counts(self.classes.select(*self.keys))
            ).filter("feature IS NOT NULL")
        return join_lookup(features, self.classes, self.keys)

    @cached_property
    def _packs(self) -> list[list[Row]]:
        """The models grouped into packs that each fit the broadcast budget; empty if they cannot be packed."""
        if not is_hashed(self.features):
            return []
        param_exprs = (
            f"{prior_log_odds_sql(self.smoothing)} AS intercept",
            f"{_base_weight_sql(self.smoothing)} AS base",
        )
        models = collect_if_small(
            self.classes.selectExpr(*self.keys, *param_exprs), MAX_PACKED_MODELS
        )
        capacity = pack_capacity(self.features.sparkSession)
        if models is None or any(model.width > capacity for model in models):
            return []
        packs = list(in_packs(models, capacity))
        return packs if len(packs) <= MAX_PACKS else []

    @cached_property
    def _all_packed(self) -> PackedModels | None:
        return (
            PackedModels(self._packs[0], self._extra_weights())
            if len(self._packs) == 1
            else None
        )

    def _extra_weights(self) -> DataFrame:
        return self.features.selectExpr(
            *self.keys, "feature", f"{_extra_weight_sql(self.smoothing)} AS extra"
        )

    def _margins_by_pack(self, vectors: DataFrame) -> DataFrame:
        vectors = materialize(vectors)
        extra_weights = materialize(self._extra_weights())
        margin_dfs = []
        for models in self._packs:
            pack = PackedModels(models, extra_weights)
            margin_dfs.append(materialize(pack.margins(vectors)))
            pack.release()
        return reduce(DataFrame.unionByName, margin_dfs)

    def _margins_by_join(
        self,
        examples: DataFrame,
        smoothing_values: Sequence[float],
        keep_unscored: bool,
    ) -> DataFrame:
        feature_lookup, class_lookup = self._lookups
        examples = self._one_row_per_model(examples, class_lookup.table)
        id_cols = examples.drop(*_FEATURE_COLUMNS).columns
        if is_hashed(self.features):
            entry_exprs = [
                "inline_outer(arrays_zip(features, counts)) AS (feature, value)"
            ]
            matched_sql = "value"
        else:
            entry_exprs = ["explode_outer(terms) AS feature", "1 AS value"]
            matched_sql = "IF(spam IS NULL, 0, value)"

        entries = feature_lookup.join(
            feature_lookup.prepare(examples).selectExpr(*id_cols, *entry_exprs)
        )
        sums = entries.groupBy(*id_cols).agg(
            F.expr(f"sum({matched_sql}) AS _length"),
            *(
                F.expr(f"sum(value * {_extra_weight_sql(alpha)}) AS _extra_{i}")
                for i, alpha in enumerate(smoothing_values)
            ),
        )
        totals = class_lookup.join(class_lookup.prepare(sums))
        margins_sql = ", ".join(
            f"{alpha}D, {prior_log_odds_sql(alpha)} + zeroifnull(_extra_{i}) + zeroifnull(_length * {_base_weight_sql(alpha)})"
            for i, alpha in enumerate(smoothing_values)
        )
        scored = totals if keep_unscored else totals.filter("n_features IS NOT NULL")
        stack_sql = (
            f"stack({len(smoothing_values)}, {margins_sql}) AS (smoothing, margin)"
        )
        return scored.selectExpr(*id_cols, "zeroifnull(_length) AS matched", stack_sql)

    @cached_property
    def _lookups(self) -> tuple[SkewAwareLookup, SkewAwareLookup]:
        return SkewAwareLookup(self.features, [*self.keys, "feature"]), SkewAwareLookup(
            self.classes, self.keys
        )

    def _one_row_per_model(self, examples: DataFrame, classes: DataFrame) -> DataFrame:
        join_keys = [key for key in self.keys if key in examples.columns]
        missing_keys = [key for key in self.keys if key not in join_keys]
        if not missing_keys:
            return examples
        lookup = SkewAwareLookup(
            classes.groupBy(*join_keys).agg(
                F.collect_list(F.struct(*missing_keys)).alias("_models")
            ),
            join_keys,
        )
        return lookup.join(lookup.prepare(examples)).selectExpr(
            "* EXCEPT (_models)", "inline_outer(_models)"
        )
