"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+; Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a token in their prefixes. Sets are joined on
prefix tokens, candidate pairs are pruned by the length and positional filters, and each remaining pair is verified once.

Identical sets are deduplicated before the join. Near-duplicates would still produce quadratically many pairs, so for
clustering, each set is first compared with one likely match. The full join then pairs only sets not yet connected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm import shingles
from mailsift.llm.arrays import unpack
from mailsift.llm.chunks import CHUNK_BYTES, map_with_duplicate_stats
from mailsift.llm.columns import ROW_KEY, rank_to_doc_id, to_keyed_rows
from mailsift.llm.components import connected_components
from mailsift.llm.stages import checkpoint_and_release_shuffle

# Single-candidate rounds repeat while the full join would exceed PAIRS_PER_POSTING and MIN_MATCH_RATE is still met.
PAIRS_PER_POSTING = 50
MIN_MATCH_RATE = 0.1

# Components that share a token are joined in blocks of about this size, so a hot token can be spread across tasks.
BLOCK_COMPONENTS = 1024

_PAIR_COLUMNS = ["one", "other"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n_words`` words is one shingle.
    Null texts and texts without words never match. ``chunk_bytes`` does not affect the result.
    """

    n_words: int = 5
    percent: int = 75
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self):
        if self.n_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("n_words must be at least 1, and percent from 1 to 100")


class JaccardJoin:
    """Similarity index over a corpus. Rows are compared by text only, regardless of id; null ids sort last."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self.percent = config.percent
        list_hashes = partial(shingles.list_shingles, config.n_words)
        order_sets = partial(shingles.order_sets, config.n_words, self.percent)
        ordered_sets = checkpoint_and_release_shuffle(
            map_with_duplicate_stats(
                docs,
                list_hashes,
                order_sets,
                shingles.ORDERED_SET_SCHEMA,
                config.chunk_bytes,
            )
        )
        self.rows = ordered_sets.drop("tokens", "prefix")
        distinct_sets = (
            ordered_sets.filter("tokens IS NOT NULL")
            .select("digest", "size", "tokens", "prefix")
            .distinct()
        )
        # Checkpoint so that the nondeterministic node ids are not recomputed.
        self.sets = checkpoint_and_release_shuffle(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        self.postings = checkpoint_and_release_shuffle(self._postings())

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component)."""
        rows = self._with_leaders().withColumn(
            "nth", F.explode(F.sequence(F.lit(1), "n_rows"))
        )
        return rows.select(
            rank_to_doc_id("rank").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            rank_to_doc_id(F.coalesce("leader.rank", "rank")).alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Return ``ROW_KEY`` and ``size`` for the first row of each connected component."""
        return (
            self._with_leaders()
            .filter("leader IS NULL OR leader = struct(rank, version)")
            .select(*ROW_KEY, "size")
        )

    def classes(self) -> DataFrame:
        """Return each distinct row's ``doc_id`` and ``class_id`` (the minimum id with the same shingle set).

        All rows in a class match each other.
        """
        rows = self._with_set_columns(self._representatives())
        return rows.select(
            rank_to_doc_id("rank").alias("doc_id"),
            rank_to_doc_id(F.coalesce("first.rank", "rank")).alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return every matching pair of :meth:`classes` as ``class_id`` and ``other_id``.

        The output is quadratic in the size of a near-duplicate cluster.
        """
        pairs = self._verified(
            self._unconnected_pairs(
                self.postings.withColumn("component", F.col("node"))
            )
        )
        for side in _PAIR_COLUMNS:
            pairs = pairs.join(
                self._representatives().selectExpr(
                    f"node AS {side}", f"first.rank AS {side}_id"
                ),
                side,
            )
        ranks = {
            "class_id": F.least("one_id", "other_id"),
            "other_id": F.greatest("one_id", "other_id"),
        }
        return pairs.filter("linked").select(
            *(rank_to_doc_id(rank).alias(name) for name, rank in ranks.items())
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index: one row per set and prefix token, for tokens that occur in multiple prefixes.

        If a token is the first that a pair shares, their overlap is at most the number of tokens from that position
        on. ``reach`` is the largest size of the other set for which this meets the threshold (the positional filter).
        """
        prefixes = self.sets.selectExpr(
            "node", "size", "length(tokens) div 8 AS n", "prefix"
        )
        exploded = prefixes.selectExpr(
            "node", "size", "n", "posexplode(prefix) AS (at, token)"
        )
        reach_expr = (
            f"(n - at) * {100 + self.percent} div {self.percent} - size AS reach"
        )
        postings = exploded.selectExpr("token", "node", "size", reach_expr)
        return postings.join(
            _rebalance_for_skew_join(
                postings.groupBy("token").count().filter("count > 1")
            ),
            "token",
            "left_semi",
        )

    def _components(self) -> DataFrame:
        postings = self.postings.withColumn("component", F.col("node"))
        compared_pairs, iteration = None, 0
        while True:
            new_pairs = checkpoint_and_release_shuffle(
                self._verified(
                    _exclude_compared_pairs(
                        _generate_candidate_pairs(postings, iteration), compared_pairs
                    )
                )
            )
            compared_pairs = (
                new_pairs
                if compared_pairs is None
                else compared_pairs.unionByName(new_pairs)
            )
            iteration = iteration + 1
            components = connected_components(
                compared_pairs.filter("linked").select(*_PAIR_COLUMNS)
            )
            postings, pairs_per_posting = _filter_cross_component_postings(
                postings, components
            )
            if (
                pairs_per_posting <= PAIRS_PER_POSTING
                or _compute_match_rate(new_pairs) < MIN_MATCH_RATE
            ):
                break
        remaining_pairs = self._verified(
            _exclude_compared_pairs(self._unconnected_pairs(postings), compared_pairs)
        )
        return connected_components(
            remaining_pairs.filter("linked").select(*_PAIR_COLUMNS).union(components)
        )

    def _unconnected_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all pairs of sets in different components that pass the prefix, length and positional filters.

        Each posting is first checked against the aggregate bounds of the other components with its token, then joined
        only to the members of the components that pass.
        """
        bounds = postings.groupBy("token", F.col("component").alias("rival")).agg(
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.max("reach").alias("max_reach"),
        )
        block_counts = _rebalance_for_skew_join(
            bounds.groupBy("token").agg(
                F.ceil(F.count("*") / BLOCK_COMPONENTS).alias("blocks")
            )
        )
        bounds = bounds.join(block_counts, "token").withColumn(
            "block", F.pmod(F.xxhash64("rival"), "blocks")
        )
        probes = postings.join(block_counts, "token").withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )

        length_filter = f"100 * size >= {self.percent} * min_size AND 100 * max_size >= {self.percent} * size"
        candidate_filter = (
            f"{length_filter} AND reach >= min_size AND max_reach >= size"
        )
        candidates = probes.join(bounds, ["token", "block"]).filter(
            f"component < rival AND {candidate_filter}"
        )
        members = postings.selectExpr(
            "token",
            "component AS rival",
            "node AS other",
            "size AS min_size",
            "size AS max_size",
            "reach AS max_reach",
        )
        pairs = candidates.select("token", "rival", "node", "size", "reach").join(
            members, ["token", "rival"]
        )
        return (
            pairs.filter(candidate_filter).selectExpr("node AS one", "other").distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Add a ``linked`` column indicating whether each pair meets the Jaccard threshold."""
        percent = self.percent

        def verify_pairs(batches):
            for batch in batches:
                columns = []
                for side in _PAIR_COLUMNS:
                    tokens, offsets = unpack(batch[f"{side}_tokens"], np.uint64)
                    columns += [
                        np.split(tokens, offsets[1:-1]),
                        batch[f"{side}_size"].to_pylist(),
                    ]
                is_match = [
                    shingles.meets_jaccard_threshold(*pair, percent)
                    for pair in zip(*columns)
                ]
                yield batch.select(_PAIR_COLUMNS).append_column(
                    "linked", pa.array(is_match, pa.bool_())
                )

        for side in _PAIR_COLUMNS:
            pairs = pairs.join(
                self.sets.selectExpr(
                    f"node {side}", f"size {side}_size", f"tokens {side}_tokens"
                ),
                side,
            )
        return pairs.mapInArrow(verify_pairs, "one long, other long, linked boolean")

    def _representatives(self) -> DataFrame:
        """Return each indexed set's ``digest``, ``node`` and minimum row key (``first``)."""
        first_rows = self.rows.groupBy("digest").agg(
            F.min(F.struct(*ROW_KEY)).alias("first")
        )
        return first_rows.join(self.sets.select("digest", "node"), "digest")

    def _with_leaders(self) -> DataFrame:
        """Return the rows with their component's minimum row key as ``leader``, which is null for most singletons."""
        sets = self._representatives().join(self._components(), "node", "left")
        sets = checkpoint_and_release_shuffle(
            sets.select(
                "digest", "first", F.coalesce("component", "node").alias("component")
            )
        )
        leaders = _rebalance_for_skew_join(
            sets.groupBy("component").agg(F.min("first").alias("leader"))
        )
        return self._with_set_columns(
            sets.join(leaders, "component").select("digest", "leader")
        )

    def _with_set_columns(self, by_digest: DataFrame) -> DataFrame:
        return self.rows.join(by_digest, "digest", "left")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, unchanged.

    Repeated rows are deduplicated, except that rows without words are always kept.
    """
    canonical_keys = checkpoint_and_release_shuffle(
        JaccardJoin(docs, config).survivors()
    )
    canonical_rows = to_keyed_rows(docs).join(
        canonical_keys.hint("shuffle_hash"), ROW_KEY
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(tiebreaker))
    return (
        canonical_rows.withColumn("nth", row_number)
        .filter("nth = 1 OR size = 0")
        .select("row.*")
    )


def _rebalance_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back. Spark splits a hot key only if both sides come from a shuffle."""
    return aggregated.hint("rebalance")


def _generate_candidate_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Generate at most one candidate pair per set by pairing it with the hub of one of its tokens.

    A token's hub is the set with the fewest rarer tokens in the first iteration, and a pseudorandom set afterwards.
    """
    hub_score = (
        F.col("reach") / F.col("size")
        if iteration == 0
        else F.xxhash64("node", F.lit(iteration))
    )
    hubs = postings.groupBy("token").agg(
        F.max(F.struct(hub_score, "node", "component", "size", "reach")).alias("hub")
    )
    candidates = postings.join(_rebalance_for_skew_join(hubs), "token").filter(
        "component != hub.component AND reach >= hub.size AND hub.reach >= size"
    )
    best_pairs = candidates.groupBy(F.col("node").alias("one")).agg(
        F.max("hub").getField("node").alias("other")
    )
    # Keep the hub second in each pair, so that the join on it has wide rows and Spark can detect the skew.
    by_unordered_pair = best_pairs.groupBy(
        F.least(*_PAIR_COLUMNS), F.greatest(*_PAIR_COLUMNS)
    )
    return by_unordered_pair.agg(F.min(F.struct(*_PAIR_COLUMNS)).alias("pair")).select(
        "pair.*"
    )


def _exclude_compared_pairs(
    pairs: DataFrame, compared_pairs: DataFrame | None
) -> DataFrame:
    if compared_pairs is None:
        return pairs
    return pairs.join(
        compared_pairs.selectExpr("stack(2, one, other, other, one) AS (one, other)"),
        _PAIR_COLUMNS,
        "left_anti",
    )


def _filter_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> tuple[DataFrame, float]:
    """Return the postings whose token spans multiple components, and the cross-component pair count per posting."""
    labelled = postings.drop("component").join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    shared_tokens = (
        labelled.groupBy("token")
        .agg(F.expr("min(component) < max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    postings = checkpoint_and_release_shuffle(
        labelled.join(_rebalance_for_skew_join(shared_tokens), "token", "left_semi")
    )

    posting_counts = postings.groupBy("token", "component").agg(
        F.expr("double(count(*)) AS n")
    )
    token_stats = posting_counts.groupBy("token").agg(
        F.expr("sum(n) AS n"), F.expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs")
    )
    return (
        postings,
        token_stats.selectExpr("zeroifnull(sum(pairs) / sum(n))").first()[0],
    )


def _compute_match_rate(verified_pairs: DataFrame) -> float:
    return verified_pairs.selectExpr("zeroifnull(avg(int(linked)))").first()[0]
