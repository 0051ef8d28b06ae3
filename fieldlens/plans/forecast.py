"""Will it rain tomorrow? A model trained on early reports, saved, and applied to later ones.

A forecast rests on the report itself and on what the training reports taught: weights, and the
averages that stand in for missing measures. So no later report changes the forecast of another.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.plans.curation import write_table
from fieldlens.plans.reports import finite, first_deliveries, measures_as_double, rain_label
from fieldlens.plans.weather import EARLY_CUTOFF, MEASURES, read_table
from fieldlens.session import new_work_dir

# The next day's rain is what the label says in other words.
KNOWN_MEASURES = tuple(m for m in MEASURES if m != "RISK_MM")
WIND_DIRECTIONS = ("WindGustDir", "WindDir9am", "WindDir3pm")
COMPASS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def forecast_inputs(observations: DataFrame) -> DataFrame:
    """One row per report: its label ``rained_next_day``, ``obs_ts``, and all that a forecast may
    use as numbers, null where unknown.

    Wind directions become their shares to the north and east, so that neighbours are close, and
    the day of the year its place in a circle."""
    columns = ["obs_ts", *KNOWN_MEASURES, *WIND_DIRECTIONS, "RainToday", "RainTomorrow"]
    reports = first_deliveries(observations, columns)
    # An array function cleans all measures with one piece of code. As one expression for each, the
    # generated code grows beyond what the JVM compiles, and every row takes several times as long.
    numbers = F.transform(F.array(*measures_as_double(reports, KNOWN_MEASURES).values()), finite)
    points = {c: F.array_position(F.array(*map(F.lit, COMPASS)), F.upper(F.trim(c))) for c in WIND_DIRECTIONS}
    reports = reports.withColumns({"numbers": numbers} | points)
    inputs = {c: F.col("numbers")[i] for i, c in enumerate(KNOWN_MEASURES)}
    inputs["rained_today"] = rain_label(F.col("RainToday")).cast("double")
    angles = [i * math.tau / len(COMPASS) for i in range(len(COMPASS))]
    for c in WIND_DIRECTIONS:
        for side, share in (("north", math.cos), ("east", math.sin)):
            inputs[f"{c}_{side}"] = F.get(F.lit([share(a) for a in angles]), F.col(c).cast("int") - 1)
    turn = F.unix_micros("obs_ts") / (365.2425 * 86_400_000_000) * 6.283185307179586
    inputs |= {"winter": F.cos(turn), "spring": F.sin(turn)}
    return reports.select("obs_id", "obs_ts", rain_label(F.col("RainTomorrow")).alias("rained_next_day"), *(x.alias(c) for c, x in inputs.items()))


def train_forecaster(inputs: DataFrame, path: str) -> None:
    """Fit a model on labelled rows of :func:`forecast_inputs` and save it to ``path``.

    Missing inputs take their average in the training rows, and each has a flag, as what a
    station doesn't report says something too. Without labelled rows this fails."""
    labelled = inputs.where("rained_next_day is not null").withColumn("label", F.col("rained_next_day").cast("double"))
    names = [c for c in inputs.columns if c not in ("obs_id", "obs_ts", "rained_next_day")]
    means = labelled.agg(F.count("*").alias("rows"), *(F.avg(c).alias(c) for c in names)).first()
    if not means["rows"]:
        raise ValueError("there are no labelled reports to train on")
    filled = [f"COALESCE(`{c}`, {means[c] or 0.0!r}D) AS `{c}_filled`, CAST(`{c}` IS NULL AS DOUBLE) AS `{c}_missing`" for c in names]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_{part}" for c in names for part in ("filled", "missing")], outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=100),
    ]
    Pipeline(stages=stages).fit(labelled).write().save(path)


def forecast(inputs: DataFrame, path: str) -> DataFrame:
    """``obs_id, rained_next_day, rain_probability`` by the model saved at ``path``."""
    done = PipelineModel.load(path).transform(inputs)
    return done.select("obs_id", "rained_next_day", F.get(vector_to_array("probability"), F.lit(1)).alias("rain_probability"))


def rain_tomorrow_forecast(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on reports observed before 2020 and forecast rain for all later ones.

    The model is saved to ``model_dir``, or to a new folder below the checkpoint folder. Training
    reads its rows several times, so the inputs are prepared once and written below that folder."""
    path = model_dir or new_work_dir(spark, "rain-forecaster")
    inputs = write_table(forecast_inputs(read_table(spark, tables_dir, "observations")), new_work_dir(spark, "forecast-inputs"))
    early = F.col("obs_ts") < F.lit(EARLY_CUTOFF)
    train_forecaster(inputs.where(early), path)
    return forecast(inputs.where(~early), path)
