"""Join helpers that broadcast based on measured table size and handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from mailsift.session import materialize

BROADCAST_BYTES_CONF = "spark.mailsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
KEY_SAMPLE_FRACTION = 0.05


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its in-memory size in bytes."""
    return df.selectExpr(f"zeroifnull(sum({_row_bytes_sql(df)}))").first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether it fits the broadcast budget."""
    return measure_size_bytes(df) <= get_broadcast_budget(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """For one side of a join on unique keys, hint a broadcast join if it fits the budget, else a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``. A small key set is broadcast to avoid shuffling ``df``."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


class SkewAwareLookup:
    """A lookup table with one row per key, to be left-joined to a much larger DataFrame with possibly skewed keys.

    A table within the broadcast budget is broadcast in full. Otherwise only the hot keys are broadcast, and the
    rest use a shuffle join. Word frequencies follow a power law, so most rows avoid the shuffle, and no shuffled
    key is frequent enough to overload a task.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self.keys = list(join_keys)
        self.table = materialize(lookup_df) if self.keys else lookup_df
        self.is_small = not self.keys or fits_broadcast(self.table)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive input if :meth:`join` will read it more than once."""
        return df if self.is_small else materialize(df)

    def join(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``df``. The added columns are null for unmatched keys."""
        if not self.keys:
            scalar_row = self.table.select(F.struct("*")).scalar()
            return df.withColumn("_only", scalar_row).selectExpr(
                "* EXCEPT (_only)", "_only.*"
            )
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, "left")

        null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in self.keys)
        non_null_df = df.filter(f"NOT ({null_key_sql})")
        hot_df, fallback_df = self._divided(non_null_df.select(*self.keys))
        flagged = df.join(
            F.broadcast(hot_df.withColumn("_hot", F.lit(True))), self.keys, "left"
        )
        shuffled = non_null_df.join(F.broadcast(hot_df), self.keys, "left_anti").join(
            fallback_df.hint("merge"), self.keys, "left"
        )
        return (
            flagged.filter(f"_hot OR {null_key_sql}").drop("_hot").unionByName(shuffled)
        )

    def _divided(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hot-key rows to broadcast, including unmatched keys, and the lookup table for the other keys.

        A row is broadcast if its key's share of the input is at least the row's share of the budget. The input shares
        sum to 1, so the broadcast rows cannot exceed the budget. Key frequencies are estimated from a sample, which
        only affects the join strategy for each key; every row is joined either way.
        """
        sample = keys_df.sample(KEY_SAMPLE_FRACTION, seed=0)
        key_counts = materialize(
            sample.groupBy(*self.keys).agg(F.expr("count(*) AS _uses"))
        )
        n_sampled, key_bytes = key_counts.selectExpr(
            "coalesce(sum(_uses), 1)", f"zeroifnull(sum({_row_bytes_sql(keys_df)}))"
        ).first()
        lookup_df = self.table
        budget = get_broadcast_budget(keys_df.sparkSession)
        if key_bytes <= budget * KEY_SAMPLE_FRACTION:
            # With few distinct keys, as in a micro-batch, prefilter the lookup table to avoid shuffling most of it.
            lookup_df = materialize(
                semi_join(lookup_df, materialize(keys_df.distinct()))
            )

        key_budget_sql = f"_uses / {n_sampled} * {budget}"
        candidate_keys = key_counts.filter(
            f"{key_budget_sql} >= {_row_bytes_sql(key_counts)}"
        )
        matched_df = lookup_df.join(F.broadcast(candidate_keys), self.keys, "left_semi")
        candidate_rows = candidate_keys.join(
            matched_df.hint("merge"), self.keys, "left"
        )
        return (
            materialize(
                candidate_rows.filter(
                    f"{key_budget_sql} >= {_row_bytes_sql(lookup_df)}"
                ).drop("_uses")
            ),
            lookup_df,
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, which should be cheap to recompute; see :class:`SkewAwareLookup`."""
    return SkewAwareLookup(lookup_df, join_keys).join(df)


def _row_bytes_sql(df: DataFrame) -> str:
    """Build SQL for a row's in-memory size: 8 bytes per field, 16 bytes of overhead, plus variable-length data."""
    size_exprs = [f"{8 * (len(df.columns) + 2)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"coalesce(8 * size(`{field.name}`) + octet_length(to_json(`{field.name}`)), 0)"
            )
    return " + ".join(size_exprs)
