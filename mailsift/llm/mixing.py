"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among the per-document sampling rates that meet every source's token target, the one with the lowest KL divergence
from a uniform rate is ``base * exp(tilt * tokens)``, capped at the maximum number of copies. The tilts, one per source,
minimise the convex dual. Its gradient is each source's token surplus, and its Hessian is diagonal because sources are
disjoint, so a Newton step is a single aggregation. Per-source state stays in DataFrames to support high-cardinality
sources such as web hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.columns import (
    hash_uniform,
    rank,
    text_or_empty,
    unpack_row_with_results,
    word_count,
)
from mailsift.operators.joins import SkewAwareLookup, fits_broadcast, join_lookup
from mailsift.operators.ordering import with_position
from mailsift.session import materialize

TOLERANCE = 1e-6
MAX_STEPS = 200
PRIORITY_BINS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Resampling settings. ``scale`` is the ratio of output to corpus size; ``max_copies`` caps copies per document.

    ``length_power=1`` measures entropy per document, so the rates of long documents change most. With 0, entropy is
    per token and all documents in a source share one rate. ``seed`` determines which documents' rates are rounded up.
    """

    scale: float = 1.5
    max_copies: int = 2
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.scale <= self.max_copies:
            raise ValueError("scale must be above 0 and at most max_copies")


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    indexed_sources = with_position(
        docs.select("source").distinct(), F.asc_nulls_last("source"), "position"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("position") % len(weight_cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Compute each row's sampling rate and number of copies.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    ``size`` is the row's token count and defaults to its word count. The token budget is split by ``weights``
    (``source``, ``weight``); any share that a source cannot supply within ``max_copies`` is redistributed to the
    others. Each source ends up within half a document of its target. The result is deterministic and independent of
    partitioning.

    Null is treated as a regular source. Sources without a positive weight and rows of size 0 or null get no copies.
    Duplicate rows are counted individually, and rows with the same id and size are rounded the same way.
    """
    sized_docs = materialize(
        _select_with_size(docs, size, F.struct("doc_id", "source"))
    )
    copy_plan = _with_copies(
        join_lookup(
            sized_docs, _solve_sampling_params(sized_docs, weights, config), ["key"]
        ),
        config,
    )
    return unpack_row_with_results(
        copy_plan,
        **{
            name: F.col(name)
            for name in ("size", "source_size", "target", "rate", "copies")
        },
    )


def resample_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Replicate rows unchanged according to :func:`plan_copies`. The plan is per source, so texts are not shuffled."""
    sized_docs = _select_with_size(docs, size, F.struct("*"))
    copy_plan = _with_copies(
        join_lookup(
            sized_docs,
            _solve_sampling_params(
                materialize(sized_docs.drop("row")), weights, config
            ),
            ["key"],
        ),
        config,
    )
    return copy_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.to_json(F.array(F.col("source").cast("string"))).alias("key")


def _select_with_size(docs: DataFrame, size: Column | None, row: Column) -> DataFrame:
    n_tokens = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    return docs.select(
        _source_key(), rank().alias("rank"), n_tokens.alias("size"), row.alias("row")
    )


def _solve_sampling_params(
    sized_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for the per-source parameters needed to compute each row's number of copies."""
    # Documents with the same source and size share a rate, so even the largest source reduces to a few thousand rows.
    size_counts = materialize(
        sized_docs.groupBy("key", "size").agg(F.count("*").alias("n_docs"))
    )
    sources = size_counts.groupBy("key").agg(
        F.expr("sum(n_docs * size) AS source_size"),
        F.expr("greatest(sum(n_docs * size) / sum(n_docs), 1) AS unit"),
    )
    weights_by_key = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = materialize(
        sources.join(weights_by_key, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    tilts = SkewAwareLookup(
        _solve_tilts(size_counts, _with_targets(weighted_sources, config), config),
        ["key"],
    )
    cutoffs = _compute_priority_cutoffs(_with_priority(tilts.join(sized_docs), config))
    return tilts.table.join(cutoffs, "key", "left").fillna({"cutoff": 1.0})


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit of weight until no more sources reach their cap."""
    max_tokens = F.col("source_size") * config.max_copies
    tokens_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= max_tokens
        n_capped, remaining_tokens, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * config.scale
            - F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, max_tokens)
            ).drop("weight")
        tokens_per_weight = max(tokens_per_weight, remaining_tokens / uncapped_weight)
        prev_n_capped = n_capped


def _tilt_statistic(config: MixConfig) -> Column:
    """Return the statistic that the tilt multiplies, normalised by the source's mean size to keep tilts on one scale."""
    return F.pow(F.col("size") / F.col("unit"), config.length_power)


def _tilted_rate(config: MixConfig) -> Column:
    return F.exp(F.col("tilt") * _tilt_statistic(config)) * config.scale


def _sampling_rate(config: MixConfig) -> Column:
    """Return the expected copy count. Excluded or capped sources would need an infinite tilt, so are set directly."""
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(
            F.col("target") >= F.col("source_size") * config.max_copies,
            float(config.max_copies),
        )
        .otherwise(F.least(_tilted_rate(config), F.lit(config.max_copies)))
    )


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Minimise the dual with Newton's method.

    The rate cap makes the gradient non-smooth, so a step outside the current bracket falls back to bisection.
    """
    state = sources.selectExpr(
        "*", "0D AS tilt", "double('-inf') AS low", "double('inf') AS high"
    )
    can_broadcast = fits_broadcast(state)
    n_tokens = F.col("n_docs") * F.col("size")
    gradient = F.sum(n_tokens * _sampling_rate(config)) - F.col("target")
    curvature = F.sum(
        F.when(
            _tilted_rate(config) <= config.max_copies,
            n_tokens * _tilted_rate(config) * _tilt_statistic(config),
        )
    )

    for _ in range(MAX_STEPS):
        grouped = size_counts.join(
            state.hint("broadcast" if can_broadcast else "merge"), "key"
        ).groupBy(*state.columns)
        derivatives = grouped.agg(
            gradient.alias("gradient"), curvature.alias("curvature")
        )
        # Coalesce broadcast-sized state to write one file per step instead of one per shuffle partition.
        derivatives = materialize(
            derivatives.coalesce(1) if can_broadcast else derivatives
        )
        derivatives = derivatives.withColumn(
            "solved", F.abs("gradient") <= F.col("target") * TOLERANCE
        )
        if derivatives.selectExpr("count_if(NOT solved)").first()[0] == 0:
            return derivatives.select(*sources.columns, "tilt")
        state = derivatives.selectExpr(
            "* EXCEPT (low, high)",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, curvature) AS newton",
        ).selectExpr(
            *sources.columns,
            "CASE WHEN solved THEN tilt WHEN low < newton AND newton < high THEN newton ELSE (low + high) / 2 END tilt",
            "low",
            "high",
        )
    raise RuntimeError(f"the tilts did not converge in {MAX_STEPS} steps")


def _with_priority(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``rate`` and the ``priority`` for rounding up, using Pareto sampling (Rosén, 1997) scaled to (0, 1].

    The priority is below 0.5 with probability equal to the rate's fractional part, and is 1 for an integer rate.
    """
    uniform = hash_uniform("rank", F.lit(config.seed))
    fraction = F.col("rate") % 1
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    return df.withColumn("rate", _sampling_rate(config)).withColumn(
        "priority", priority
    )


def _with_copies(df: DataFrame, config: MixConfig) -> DataFrame:
    return _with_priority(df, config).withColumn(
        "copies", F.expr("int(floor(rate)) + int(priority < cutoff)")
    )


def _compute_priority_cutoffs(df: DataFrame) -> DataFrame:
    """Compute the priority below which rows must be rounded up to meet each source's target.

    A histogram locates the bin containing the cutoff, so only a small fraction of even the largest source is sorted.
    """
    binned = df.withColumn("bin", F.floor(F.col("priority") * PRIORITY_BINS))
    histogram = binned.groupBy("key", "target", "bin").agg(
        F.expr("sum(size) AS tokens"), F.expr("sum(floor(rate) * size) AS sure")
    )
    source_window = Window.partitionBy("key")
    shortfall = F.greatest(
        F.col("target") - F.sum("sure").over(source_window), F.lit(0)
    )
    remaining_shortfall = (
        shortfall - F.sum("tokens").over(source_window.orderBy("bin")) + F.col("tokens")
    )
    cutoff_bins = histogram.withColumn("missing", remaining_shortfall).filter(
        "0 <= missing AND missing < tokens"
    )

    cutoff_bin_rows = join_lookup(
        binned, cutoff_bins.selectExpr("key", "bin AS edge", "missing"), ["key"]
    ).filter("bin = edge")
    tokens_by_priority = cutoff_bin_rows.groupBy(
        "key", "edge", "missing", "priority"
    ).agg(F.expr("sum(size) AS tokens"))
    overshoots = F.sum("tokens").over(source_window.orderBy("priority")) - F.col(
        "tokens"
    ) / 2 > F.col("missing")
    min_excluded_priority = F.min(F.when(F.col("overshoots"), F.col("priority")))
    cutoff = F.least(
        min_excluded_priority, (F.max("edge") + 1) / PRIORITY_BINS, F.lit(1.0)
    )
    return (
        tokens_by_priority.withColumn("overshoots", overshoots)
        .groupBy("key")
        .agg(cutoff.alias("cutoff"))
    )
