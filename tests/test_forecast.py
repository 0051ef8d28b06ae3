"""The rain forecast knows nothing of later labels, and beats a constant forecast."""

import datetime

import pytest
from pyspark.sql import functions as F

from fieldlens.plans import forecast
from fieldlens.plans.weather import EARLY_CUTOFF, TEXT_MEASURES


def test_forecasts_rest_on_training_and_own_report(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    reports = spark.read.parquet(f"{tables}/observations.parquet")
    late = F.col("obs_ts") >= F.lit(EARLY_CUTOFF)
    found = {r.obs_id: r for r in forecast.rain_tomorrow_forecast(spark, tables).collect()}
    assert len(found) == reports.where(late).select("obs_id").distinct().count()
    assert all(0 <= r.rain_probability <= 1 for r in found.values())

    labelled = [r for r in found.values() if r.rained_next_day is not None]
    train = forecast.forecast_inputs(reports).where(~late)
    share = train.agg(F.avg(F.col("rained_next_day").cast("double"))).first()[0]
    errors = [(r.rain_probability - r.rained_next_day) ** 2 for r in labelled]
    assert sum(errors) <= 0.8 * sum((share - r.rained_next_day) ** 2 for r in labelled)

    changed = reports.where(~late | (F.col("obs_id") % 3 == 0)).withColumns(
        {"RainTomorrow": F.when(late, "Yes").otherwise(F.col("RainTomorrow")), "RISK_MM": F.when(late, "99").otherwise(F.col("RISK_MM"))}
    )
    changed.write.parquet(str(tmp_path / "observations.parquet"))
    rows = forecast.rain_tomorrow_forecast(spark, str(tmp_path), str(tmp_path / "model")).collect()
    assert 0 < len(rows) < len(found)
    for row in rows:
        assert row.rain_probability == pytest.approx(found[row.obs_id].rain_probability, abs=1e-9)
    again = forecast.forecast(forecast.forecast_inputs(changed).where(late), str(tmp_path / "model"))
    assert sorted(again.collect()) == sorted(rows)


def test_training_needs_labels(spark, data_root, tmp_path):
    inputs = forecast.forecast_inputs(spark.read.parquet(f"{data_root}/sf0.001/observations.parquet"))
    with pytest.raises(ValueError, match="no labelled reports"):
        forecast.train_forecaster(inputs.limit(0), str(tmp_path / "model"))


def test_reports_are_prepared_once(spark, tmp_path):
    start = datetime.datetime(2019, 12, 1, 9)
    cells = {c: F.lit("1.5" if c in TEXT_MEASURES else 2.0) for c in forecast.KNOWN_MEASURES}
    texts = {"WindGustDir": F.lit(" nne "), "WindDir9am": F.lit("?"), "WindDir3pm": F.lit(None).cast("string"), "RainToday": F.lit("Yes")}
    day = F.lit(start) + F.make_dt_interval(F.col("obs_id").cast("int"))
    reports = spark.range(60).withColumnRenamed("id", "obs_id").withColumns({"obs_ts": day, "received_at": day} | cells | texts)
    reports = reports.withColumns({"Rainfall": F.when(F.col("obs_id") > 0, "-Infinity"), "RainTomorrow": F.when(F.col("obs_id") % 3 == 0, "Yes").otherwise("No")})
    reports.write.parquet(str(tmp_path / "observations.parquet"))

    row = forecast.forecast_inputs(reports).where("obs_id = 1").first()
    assert (row.Rainfall, row.Sunshine, row.Humidity3pm, row.rained_today) == (None, 1.5, 2.0, 1.0)
    assert (row.WindGustDir_north, row.WindGustDir_east) == pytest.approx((0.9238795325, 0.3826834324))
    assert row.WindDir9am_north is None and row.WindDir3pm_east is None

    found = forecast.rain_tomorrow_forecast(spark, str(tmp_path))
    assert found.count() == 29
    # Every pass over the reports would merge their copies anew, so training and forecasts read what was prepared.
    assert not [f for f in found.inputFiles() if "observations.parquet" in f]
