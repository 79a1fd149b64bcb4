"""Extension points: user functions as Arrow-batched pandas UDFs, mergeable custom aggregates, row
generators, and custom pipeline stages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasMaxIter, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str], dtype, out: str = "result") -> DataFrame:
    """A user function over column values, called on Arrow batches (``fn`` takes and returns pandas Series)."""
    udf = F.pandas_udf(fn, dtype)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def aggregate_custom(df: DataFrame, keys: list[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                     partial_schema: str, merge: Callable[[pd.DataFrame], pd.DataFrame], out_schema: str) -> DataFrame:
    """A user-defined mergeable aggregate: ``partial`` runs per partition and key (map side), its small
    results are shuffled by key and ``merge`` combines them.  A key holding most rows is reduced inside
    every partition before anything moves."""

    def per_partition(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        for _, g in pdf.groupby(keys, dropna=False, sort=False):
            yield partial(g)

    partials = df.mapInPandas(per_partition, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, out_schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A user function yielding zero or more rows per input row, on Arrow batches."""

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


class ShiftTransformer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A custom stage adding a constant to a double column, with a type check and save/load."""

    shift = Param(Params._dummy(), "shift", "value added to the input", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol: str = "input", outputCol: str = "output", shift: float = 0.5):
        super().__init__()
        self._setDefault(shift=0.5)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        field = dataset.schema[self.getInputCol()]
        if not isinstance(field.dataType, T.NumericType):
            raise TypeError(f"{field.name} must be numeric, got {field.dataType.simpleString()}")
        return dataset.withColumn(self.getOutputCol(), F.col(self.getInputCol()).cast("double") + F.lit(self.getOrDefault(self.shift)))


def column_transformer(shift: float = 0.5, input_col: str = "input", output_col: str = "output") -> ShiftTransformer:
    return ShiftTransformer(inputCol=input_col, outputCol=output_col, shift=shift)


class MarginModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Scores ``(-margin, margin)`` with margin = w · x; predicts 1 when the margin is positive."""

    weights = Param(Params._dummy(), "weights", "one weight for each feature", typeConverter=TypeConverters.toListFloat)

    def __init__(self, weights=None):
        super().__init__()
        self._set(weights=list(weights or []))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector, vector_to_array

        w = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.weights)])
        margin = F.aggregate(F.zip_with(vector_to_array("features"), w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        return dataset.withColumn("rawPrediction", array_to_vector(F.array(-margin, margin))).withColumn(
            "prediction", F.when(margin > 0, 1.0).otherwise(0.0)
        )


class MarginClassifier(Estimator, HasMaxIter):
    """A custom estimator fitted by full-batch logistic gradient descent (labels 0/1 mapped to ±1)."""

    def __init__(self, maxIter: int = 100):
        super().__init__()
        self._set(maxIter=maxIter)

    def _fit(self, dataset: DataFrame) -> MarginModel:
        from pyspark.ml.functions import vector_to_array

        from kestrel.operators.vectors import logistic_descent

        pts = dataset.select(vector_to_array("features").alias("x"), (F.col("label") * 2 - 1).cast("double").alias("y"))
        first = pts.first()
        dim = len(first.x) if first else 0
        iters = self.getOrDefault(self.maxIter)
        w = logistic_descent(pts, dim, iters) if iters > 0 and dim else [0.0] * dim
        return MarginModel(np.asarray(w).tolist())


def custom_classifier(max_iter: int = 100) -> MarginClassifier:
    return MarginClassifier(maxIter=max_iter)
