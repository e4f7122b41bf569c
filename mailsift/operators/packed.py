"""Linear models on hashed vectors, packed into a broadcast array so that scoring needs no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.functions.sparse import dot_products
from mailsift.operators.bounded import create_literal_df
from mailsift.operators.joins import get_broadcast_budget


def pack_capacity(spark: SparkSession) -> int:
    """Return the number of weights that fit the broadcast budget."""
    return get_broadcast_budget(spark) // np.dtype(np.float64).itemsize


def in_packs(models: Sequence[Row], capacity: int) -> Iterator[list[Row]]:
    """Group models into one or more packs with a total width of at most ``capacity``. Each model must fit on its own."""
    pack, pack_width = [], 0
    for model in sorted(models, key=lambda model: model.width):
        if pack_width + model.width > capacity:
            yield pack
            pack, pack_width = [], 0
        pack.append(model)
        pack_width += model.width
    yield pack


class PackedModels:
    """The weights of several models, concatenated into one broadcast array.

    Each row of ``models`` has the key columns, including ``width``, followed by its ``intercept`` and the ``base``
    weight shared by its buckets. ``extra_weights`` has the key columns, a ``feature`` and that bucket's ``extra``
    weight. Rows for other models are ignored, so the data collected to the driver is bounded by the total width.
    """

    def __init__(self, models: Sequence[Row], extra_weights: DataFrame):
        spark = extra_weights.sparkSession
        key_schema = extra_weights.drop("feature", "extra").schema
        widths = np.array([model.width for model in models], dtype=np.int64)
        offsets = (np.cumsum(widths) - widths).tolist()
        schema = (
            StructType(list(key_schema))
            .add("intercept", "double")
            .add("base", "double")
            .add("start", "long")
        )
        self._keys = key_schema.names
        self._layout = create_literal_df(
            spark, schema, [(*model, offset) for model, offset in zip(models, offsets)]
        )

        with_offsets = extra_weights.join(F.broadcast(self._layout), self._keys)
        entries = with_offsets.selectExpr("start + feature AS cell", "extra").toArrow()
        weights = np.repeat([model.base for model in models], widths)
        weights[entries["cell"].to_numpy()] += entries["extra"].to_numpy()
        self._weights = spark.sparkContext.broadcast(weights)

    def margins(self, vectors: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Replace each vector with its ``margin`` under every model that matches on their shared key columns."""
        join_keys = [key for key in self._keys if key in vectors.columns]
        missing_keys = [key for key in self._keys if key not in join_keys]
        models = F.collect_list(F.struct(*missing_keys, "intercept", "start")).alias(
            "_models"
        )
        models_by_key = F.broadcast(self._layout.groupBy(*join_keys).agg(models))
        return (
            vectors.join(
                models_by_key, join_keys, "left" if keep_unmatched else "inner"
            )
            .withColumn(
                "_products",
                dot_products("features", "counts", "_models.start", self._weights),
            )
            .selectExpr(
                "* EXCEPT (features, counts, _models, _products)",
                "inline_outer(arrays_zip(_models, _products)) AS (_model, _product)",
            )
            .selectExpr(
                "* EXCEPT (_model, _product)",
                *(f"_model.`{key}`" for key in missing_keys),
                "_model.intercept + _product AS margin",
            )
        )

    def release(self) -> None:
        """Destroy the broadcast weights. Margins that have not been materialized can no longer be computed."""
        self._weights.destroy()
