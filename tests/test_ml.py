from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer

from fieldlens.ml import ColumnProfiler, ColumnProfilerModel, MeasureTextToDouble
from fieldlens.operators.annotate import read_profile


def test_pipeline_save_load_annotates_without_recomputing(spark, tmp_path):
    fit_rows = [("1.5", "Yes"), ("2", "No"), ("NA", "No"), ("4", "Yes"), ("3.5", None)]
    df = spark.createDataFrame(fit_rows, "m string, label string")
    pipeline = Pipeline(stages=[
        MeasureTextToDouble(inputCols=["m"]),
        StringIndexer(inputCol="label", outputCol="labelIndex", handleInvalid="keep"),
        ColumnProfiler(inputCols=["m", "labelIndex"], targetCol="labelIndex", exact=True),
    ])
    model = pipeline.fit(df)
    path = str(tmp_path / "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    assert isinstance(loaded.stages[-1], ColumnProfilerModel)
    other = spark.createDataFrame([("100", "Maybe"), ("200", "Yes")], "m string, label string")
    out = loaded.transform(other)
    assert [r["labelIndex"] for r in out.collect()] == [2.0, 1.0]
    assert "ml_attr" in out.schema["labelIndex"].metadata
    table, _ = read_profile(out.select("m", "labelIndex"))
    stats = {r["column_name"]: r for r in table.collect()}
    assert stats["m"]["max"] == 4.0 and stats["m"]["distinct"] == 4.0
    assert loaded.stages[-1].profiles() == model.stages[-1].profiles()
