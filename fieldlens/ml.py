"""Spark ML stages: a column profiler that fits in a ``Pipeline``.

``ColumnProfiler`` is an estimator: ``fit`` runs ``profile`` once over the
input and stores the statistics (as JSON) in a ``ColumnProfilerModel``.
``transform`` only attaches the stored statistics to the columns'
metadata: it reads no statistics from the data and changes no row, so
applying a saved model to new data stamps the fitting data's statistics.
``MeasureTextToDouble`` converts measurement text to double with the
library's tolerant rule so the whole job can be one pipeline.  All stages
save and load with the standard ML persistence.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from fieldlens.operators.annotate import attach_profile, metadata_value, value_from_metadata
from fieldlens.operators.prepare import cast_to_double
from fieldlens.operators.profile import STATISTICS, profile


class MeasureTextToDouble(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Convert the input columns to double in place (tolerant text rule)."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cast_to_double(dataset, self.getInputCols())


class _ProfilerParams(HasInputCols):
    targetCol = Param(Params._dummy(), "targetCol", "numeric target column", TypeConverters.toString)
    exact = Param(Params._dummy(), "exact", "exact distinct counts and quantiles", TypeConverters.toBoolean)
    rsd = Param(Params._dummy(), "rsd", "relative standard deviation of distinct sketches", TypeConverters.toFloat)
    accuracy = Param(Params._dummy(), "accuracy", "accuracy of quantile sketches", TypeConverters.toInt)
    spearmanNulls = Param(Params._dummy(), "spearmanNulls", "zero or drop", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(exact=False, rsd=0.05, accuracy=10000, spearmanNulls="zero")

    def getTargetCol(self) -> str:
        return self.getOrDefault(self.targetCol)


class ColumnProfiler(Estimator, _ProfilerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator computing the eleven statistics of ``inputCols`` against ``targetCol``."""

    @keyword_only
    def __init__(self, *, inputCols=None, targetCol=None, exact=False, rsd=0.05, accuracy=10000, spearmanNulls="zero"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ColumnProfilerModel":
        table = profile(
            dataset,
            self.getInputCols(),
            self.getTargetCol(),
            exact=self.getOrDefault(self.exact),
            rsd=self.getOrDefault(self.rsd),
            accuracy=self.getOrDefault(self.accuracy),
            spearman_nulls=self.getOrDefault(self.spearmanNulls),
        )
        # One row per profiled column: a bounded result.
        stored = {r["column_name"]: {s: metadata_value(r[s]) for s in STATISTICS} for r in table.collect()}
        model = ColumnProfilerModel(profilesJson=json.dumps(stored, sort_keys=True))
        model._set(inputCols=self.getInputCols(), targetCol=self.getTargetCol())
        return self._copyValues(model)


class ColumnProfilerModel(Model, _ProfilerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Attaches stored profiles to column metadata; rows are unchanged."""

    profilesJson = Param(Params._dummy(), "profilesJson", "fitted profiles as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, profilesJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def profiles(self) -> dict[str, dict[str, float | None]]:
        stored = json.loads(self.getOrDefault(self.profilesJson))
        return {c: {s: value_from_metadata(v.get(s)) for s in STATISTICS} for c, v in stored.items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return attach_profile(dataset, self.profiles())
